"""Tests that sketch estimates stay within their error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql.functions import expr, lit

from jobwharf.operators import sketches
from jobwharf.queries import analysis, serving
from tests.support import assert_rows_equal, at, records, read_stored_records


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_serving_estimates(spark, data_dir):
    profiles = read_stored_records(data_dir, "job_profiles")
    rows = records(serving.approx_serving_stats(spark, data_dir))
    assert sorted(row["city"] for row in rows) == sorted(
        {"all", *(profile["city"] or "other" for profile in profiles)}
    )
    for row in rows:
        group = [
            profile
            for profile in profiles
            if row["scope"] == "all" or (profile["city"] or "other") == row["city"]
        ]
        assert row["jobs"] == len(group)
        for estimate_col, field in (
            ("urls", "job_url"),
            ("companies", "company_name"),
            ("locations", "location"),
        ):
            assert_close(
                row[estimate_col], len({profile[field] for profile in group} - {None})
            )


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    profiles = spark.range(200_000).selectExpr(
        "string(id) as job_url",
        "'' as company_name",
        "string(null) as location",
        "string(null) as city",
    )
    estimates = sketches.approx_serving_stats(profiles)
    for row in records(estimates):
        assert_close(row["urls"], 200_000)
        assert (row["companies"], row["locations"]) == (1, 0)
    with_duplicates = profiles.union(profiles.limit(50_000)).repartition(3)
    assert_rows_equal(
        sketches.approx_serving_stats(with_duplicates).drop("jobs"),
        estimates.drop("jobs"),
    )


def assert_frequent_values(rows, field, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {
        row["label"]: row["cnt"]
        for row in rows
        if row["field"] == field and row["total"] == total
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for value, estimate in estimated_counts.items():
        assert (
            exact_counts[value] >= 0.004 * total
            and abs(estimate - exact_counts[value]) <= 0.001 * total
        )


def test_frequent_values(spark, data_dir):
    rows = records(analysis.approx_top_values(spark, data_dir))
    postings = read_stored_records(data_dir, "raw_postings")
    for field in ("job_title", "company_name", "location"):
        assert_frequent_values(
            rows,
            field,
            Counter(
                posting[field] for posting in postings if posting[field] is not None
            ),
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "case when id % 200 = 0 then '' when id % 251 = 1 then 'rare' when id % 3 = 0 then 'hot' else hex(id) end"
    titles = spark.range(300_000).select(expr(title_expr).alias("job_title"))
    exact_counts = Counter(titles.toArrow()["job_title"].to_pylist())
    assert_frequent_values(
        records(sketches.approx_top_values(titles, ["job_title"])),
        "job_title",
        exact_counts,
    )


def test_length_quantiles(spark, data_dir):
    lengths_by_month = defaultdict(list)
    for posting in read_stored_records(data_dir, "raw_postings"):
        lengths_by_month[posting["landed_at"].date().replace(day=1)].append(
            len(posting["description"] or "")
        )
    rows = records(analysis.description_length_quantiles(spark, data_dir))
    assert sorted(row["month"] for row in rows) == sorted(lengths_by_month)
    for row in rows:
        lengths = lengths_by_month[row["month"]]
        assert (row["postings"], row["max_length"]) == (len(lengths), max(lengths))
        for column, quantile in (
            ("p10", 0.1),
            ("p50", 0.5),
            ("p90", 0.9),
            ("p99", 0.99),
        ):
            assert row[column] in lengths
            assert sum(length < row[column] for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)
            assert sum(length <= row[column] for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)


def parse_utc_day(text):
    """Return the UTC date of a date string or a timestamp with at least second precision, otherwise None."""
    try:
        timestamp = at(text) if text and (len(text) == 10 or len(text) >= 19) else None
    except ValueError:
        return None
    return timestamp and (timestamp - (timestamp.utcoffset() or timedelta())).date()


def test_rolling_distinct_counts(spark, data_dir):
    postings_by_day = defaultdict(list)
    for posting in read_stored_records(data_dir, "raw_postings"):
        postings_by_day[parse_utc_day(posting["scraped_at"])].append(posting)
    rows = records(analysis.rolling_distinct_postings(spark, data_dir))
    assert sorted(row["day"] for row in rows) == sorted(postings_by_day.keys() - {None})
    for row in rows:
        window = [
            posting
            for offset in range(30)
            for posting in postings_by_day.get(row["day"] - timedelta(days=offset), [])
        ]
        assert row["sightings"] == len(window)
        for estimate_col, field in (("urls", "job_url"), ("boards", "company_path")):
            assert_close(
                row[estimate_col],
                len({posting[field] for posting in window} - {None, ""}),
            )


def test_rolling_distinct_counts_with_high_cardinality(spark):
    """Every third day has 3,000 URLs, a third of them new, plus one row with an empty URL and a null company path."""
    postings = (
        spark.range(20 * 3_001)
        .selectExpr("int(id div 3001) as crawl", "id % 3001 as item")
        .selectExpr(
            "concat(date_add('2024-01-01', 3 * crawl), 'T23:59:59') as scraped_at",
            "if(item < 3000, string(crawl * 1000 + item), '') as job_url",
            "if(item < 3000, string(item % 7), null) as company_path",
        )
    )
    unparseable = postings.limit(5).withColumn("scraped_at", lit("unknown"))
    rows = sorted(
        records(sketches.rolling_distinct_postings(postings.union(unparseable))),
        key=lambda row: row["day"],
    )
    assert [row["day"] for row in rows] == [
        date(2024, 1, 1) + timedelta(days=3 * crawl) for crawl in range(20)
    ]
    for crawl, row in enumerate(rows):
        crawls_in_window = min(crawl + 1, 10)
        assert (row["sightings"], row["boards"]) == (3_001 * crawls_in_window, 7)
        assert_close(row["urls"], 2_000 + 1_000 * crawls_in_window)
