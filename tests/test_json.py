"""Tests for JSON parsing at and beyond the limits of Spark's built-in parser. All payloads are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    now,
    octet_length,
    repeat,
)

from jobwharf.sinks.documents import parse_items, read_lines
from jobwharf.sources import keyvalue, lake, payloads
from tests.support import assert_rows_equal, at, frame

NOW = at("2024-05-01T10:00:00")


def parse_request_entries(spark, *bodies):
    return payloads.parse_requests(
        frame(
            spark,
            "push_requests",
            [(request_id, NOW, body) for request_id, body in enumerate(bodies)],
        )
    )


def build_push_body(data):
    return f'{{"table": "jobsprofiles", "data": {data}}}'


def test_rejects_forged_end_marker_and_malformed_json(spark):
    invalid_bodies = [
        build_push_body("[{}]") + ',"jobwharf: end of document"] garbage',
        build_push_body("[{}]") + "]",
        build_push_body("[NaN]"),
        build_push_body("[{},]"),
    ]
    assert_rows_equal(
        payloads.build_responses(parse_request_entries(spark, *invalid_bodies)).drop(
            "request_id"
        ),
        [("not_json", 0, 0)] * 4,
    )


def test_non_string_values_preserve_source_text(spark):
    raw_values = [
        "1.0",
        "1e3",
        "-0",
        '{"b":1, "a": [2 ]}',
        "1" * 44,
        "9" * 5_000,
        "true",
    ]
    bodies = [
        build_push_body(f'[{{"team" : {text}, "location": "\\u00e9"}}]')
        for text in raw_values
    ]
    bodies.append(build_push_body('[{"\\u0074eam": 2.50}]'))
    result_df = parse_request_entries(spark, *bodies).select("team", "location")
    assert_rows_equal(
        result_df, [*((text, "é") for text in raw_values), ("2.50", None)]
    )


def test_duplicate_keys_use_last_value_without_changing_spark_conf(spark):
    original_conf = spark.conf.getAll
    posting = '{"team": "old", "team": "new", "x": {"y": 1, "y": 2}, "scraped_at": 0, "scraped_at": 1.5}'
    result_df = parse_request_entries(
        spark, '{"table": 7, "data": 7, ' + build_push_body(f"[{posting}, 7]")[1:]
    )
    expected = [
        ("ok", "new", at("1970-01-01T00:00:01.5"), None),
        ("ok", None, NOW, "7"),
    ]
    assert_rows_equal(
        result_df.select("outcome", "team", "scraped_at", "content"), expected
    )
    assert spark.conf.getAll == original_conf


def test_parses_push_request_with_21_million_character_string(spark):
    prefix, suffix = build_push_body(
        '[{"description": "TEXT"}, {"description": "short"}]'
    ).split("TEXT")
    body = concat(
        lit(prefix), repeat(col("id").cast("string"), 21_000_000), lit(suffix)
    )
    requests_df = spark.range(1).select(
        col("id").alias("request_id"), now().alias("received_at"), body.alias("body")
    )
    result_df = payloads.parse_requests(requests_df).select(
        "outcome", length("description")
    )
    assert_rows_equal(result_df, [("ok", 21_000_000), ("ok", 5)])


def test_parses_140_megabyte_lake_document(spark):
    job = concat(
        lit('{"description": "'),
        repeat(col("id").cast("string"), 100_000),
        lit('"},\n'),
    )
    body = concat(
        lit('{"total_jobs": 1401, "jobs": ['), repeat(job, 1_400), lit("{}]}")
    )
    objects_df = spark.range(1).select(
        lit("raw_data/large.json").alias("object_key"), body.alias("body")
    )
    postings_df = lake.select_postings(
        lake.explode_documents(lake.parse_documents(objects_df))
    )
    assert_rows_equal(
        postings_df.agg(count("*"), F.sum(octet_length("description"))),
        [(1_401, 140_000_000)],
    )


def test_decodes_key_value_record_with_very_long_values_and_names(spark):
    prefix, suffix = (
        f'{{"description": {{"S": "TEXT"}}, "{"n" * 60_000}": {{"N": "1.{"0" * 20_000}"}}}}'.split(
            "TEXT"
        )
    )
    item = concat(
        lit(prefix), repeat(col("id").cast("string"), 21_000_000), lit(suffix)
    )
    items_df = spark.range(1).select(col("id").alias("item_id"), item.alias("item"))
    attributes_df = keyvalue.decode_attributes(items_df)
    result_df = attributes_df.select(
        length("attribute"), octet_length("text_value"), "number_value"
    )
    assert_rows_equal(result_df, [(11, 21_000_000, None), (60_000, None, 1.0)])
    assert_rows_equal(
        keyvalue.decode_postings(items_df).select(octet_length("description")),
        [(21_000_000,)],
    )


def test_validates_deeply_nested_json(spark):
    def build_nested_json(inner_json):
        return '[{"a": ' * 20_000 + inner_json + " }]" * 20_000

    valid = ["0", '"]"', "[ ]", '{ "b" : {}, "c": [1, null] }']
    invalid = [
        "",
        "[1,]",
        "[1 2]",
        '{"b"}',
        "{1: 2}",
        '{"b": 1,}',
        "[}",
        "NaN",
        "[",
        "0}",
    ]
    bodies = [
        build_push_body(
            f'[{{"team": "kept", "extra": {build_nested_json(inner_json)}}}]'
        )
        for inner_json in valid + invalid
    ]
    expected = [("ok", "kept")] * len(valid) + [("not_json", None)] * len(invalid)
    assert_rows_equal(
        parse_request_entries(spark, *bodies).select("outcome", "team"), expected
    )


def test_non_object_elements_exceeding_parser_limits_are_quarantined_verbatim(spark):
    elements = ["7" * 1_200, "[" * 3_000 + "]" * 3_000, f'"{"x" * 20_000}"']
    timestamped_postings = (
        f'{{"scraped_at": 1.5{"0" * 1_200}}}, {{"scraped_at": {"9" * 1_200}}}'
    )
    entries_df = parse_request_entries(
        spark, build_push_body(f"[{', '.join(elements)}, {timestamped_postings}]")
    )
    assert_rows_equal(
        payloads.select_rejected_entries(entries_df).select("position", "content"),
        enumerate(elements),
    )
    assert_rows_equal(
        payloads.select_accepted_postings(entries_df).select("scraped_at"),
        [(at("1970-01-01T00:00:01.5"),), (None,)],
    )


def test_parse_items_raises_on_malformed_line(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n {"team":"cut\n]\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        parse_items(read_lines(spark, [str(tmp_path)]), "team string").collect()
