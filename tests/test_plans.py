"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from jobwharf.queries.catalogue import all_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name):
        all_queries()[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "keyword_hits",
        "company_profiles",
        "serving_stats",
        "serving_page",
        "crawler_agreement",
        "board_freshness",
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_of(name))


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("crawl_run_stats", "body"),
        ("file_inventory", "body"),
        ("chart_frames", "description"),
        ("board_changes", "description"),
    ],
)
def test_unused_large_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(name))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["page_links", "directory_crawler_postings", "selector_coverage"]
)
def test_status_filter_is_pushed_down_and_pages_are_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"PushedFilters: .*EqualTo\(status,200\)", plan)
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize("name", ["kv_decode", "data_quality", "table_recency"])
def test_json_is_parsed_once_with_python_udf_only_as_fallback(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"parseJson\(concat", plan))
        == len(re.findall(r"\(\d+\) ArrowEvalPython", plan))
        == 1
    )
    assert re.search(
        r"source_reading\(.*CASE WHEN NOT .*document.* THEN item#\d+ END", plan
    )


@pytest.mark.parametrize(
    "name", ["company_preview", "monthly_city_titles", "chart_frames"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_first_page_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("filtered_page")


def test_first_page_pushes_timestamp_filter_into_description_scan(plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*description", plan_of("serving_page")
    )
    assert "GreaterThanOrEqual(scraped_at," in pushed_filters
