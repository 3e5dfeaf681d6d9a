"""Edge-case tests for column expressions."""

from datetime import date

from pyspark.sql.functions import parse_json, to_json

from jobwharf.functions import json, places, text, times, urls
from jobwharf.functions.titles import extract_role_candidates
from jobwharf.vocabulary import SERVING_CITIES
from tests.support import at, evaluate_expression, frame, records


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases), data_type)))
        == cases
    )


def test_strip_removes_all_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        text.strip("value"),
        {"\t a b\u00a0\n": "a b", "\u3000": "", "\u200bx": "\u200bx", None: None},
    )


def test_contains_any_matches_literal_substrings(spark):
    cases = {"VISA": True, "C++ dev": True, "ccc": False, "aXb": False, None: False}
    assert_expression_results(
        spark, text.contains_any("value", ["sa", "c++", "a.b"]), cases
    )
    assert_expression_results(
        spark, text.contains_any("value", []), {"anything": False}
    )


def test_find_whole_words(spark):
    cases = {
        "Perth, WA / wa": ("wa",),
        "éwa 𝒳wa wa2 awake": (),
        "Australian_australia": ("australia", "australian"),
    }
    assert_expression_results(
        spark, text.find_whole_words("value", ["wa", "australia", "australian"]), cases
    )


def test_city_precedence_follows_list_order(spark):
    cases = {
        "Brisbane or SYDNEY": "Sydney",
        "Hobart": "Hobart",
        "\tLondon ": "London",
        "  ": None,
        None: None,
    }
    assert_expression_results(spark, places.normalize_location("value"), cases)
    assert_expression_results(
        spark,
        places.extract_city("value", SERVING_CITIES),
        {"Brisbane or Sydney": "sydney", "Hobart": None},
    )


def test_parse_iso(spark):
    valid_cases = {
        "2024-10-06T02:30:00": at("2024-10-06T02:30:00"),
        "2024-01-31 10:00:00.25Z": at("2024-01-31T10:00:00.25"),
        "2024-01-31T10:00:00+10:30": at("2024-01-30T23:30:00"),
        "2024-01-31": at("2024-01-31T00:00:00"),
    }
    invalid_inputs = [
        "",
        "2024",
        "2024-1-5",
        "2024-13-01",
        "2024-01-31T10:00",
        "2024-01-31\n",
        "31/01/2024 10:00",
        None,
    ]
    assert_expression_results(
        spark, times.parse_iso("value"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_from_epoch_seconds(spark):
    cases = {
        1714463382.95129: at("2024-04-30T07:49:42.951290"),
        0.9999996: at("1970-01-01T00:00:01"),
        -0.5: at("1969-12-31T23:59:59.5"),
        253402300800.0: None,
        float("inf"): None,
    }
    assert_expression_results(spark, times.from_epoch_seconds("value"), cases, "double")


def test_timestamp_conversions_use_utc(spark):
    # This hour falls in a daylight saving gap in the session time zone.
    timestamp = at("2024-10-06T02:30:05.000250")
    assert_expression_results(
        spark,
        times.format_iso("value"),
        {timestamp: "2024-10-06T02:30:05.000250", None: None},
        "timestamp",
    )
    assert_expression_results(
        spark,
        times.format_compact_timestamp("value"),
        {timestamp: "20241006_023005"},
        "timestamp",
    )
    assert_expression_results(
        spark,
        times.utc_date("value"),
        {at("1969-12-31T23:59:59.5"): date(1969, 12, 31)},
        "timestamp",
    )
    assert_expression_results(
        spark,
        times.parse_compact_timestamp("value"),
        {"20241006_023005": at("2024-10-06T02:30:05"), "20241306_000000": None},
    )


def test_urls(spark):
    assert_expression_results(
        spark,
        urls.is_company_link("value"),
        {"/a": True, "/a/b": False, "/": False, "a": False, "/a/\n": False},
    )
    assert_expression_results(
        spark, urls.is_company_link("value", 2), {"/𝒳": False, "/xy": True}
    )
    assert_expression_results(
        spark,
        urls.to_absolute_url("value", "https://h"),
        {"/a": "https://h/a", "a": "a", "": ""},
    )
    assert_expression_results(
        spark,
        urls.first_path_segment("value"),
        {"https://h/acme/job/1": "acme", "https://h?to=/job/1": ""},
    )


def test_document_must_be_exactly_one_json_value(spark):
    cases = {' {"a": 1}\n': '{"a":1}', '{"a": 1, "a": 2}': '{"a":2}', "null": "null"}
    cases |= dict.fromkeys(
        [
            '{"a": 1} x',
            '{"a": 1}]',
            "{} {}",
            "1, 2",
            '{"a": 1',
            "{'a': 1}",
            "NaN",
            "",
            None,
        ]
    )
    parsed = json.with_document(
        frame(spark, "body string", [(body,) for body in cases]), "body"
    )
    rows = records(parsed.select("body", to_json("document").alias("text")))
    assert {row["body"]: row["text"] for row in rows} == cases


def test_json_accessors_respect_value_types(spark):
    value = parse_json("value")
    assert_expression_results(
        spark, json.as_string(value), {'"7"': "7", "7": None, "null": None}
    )
    assert_expression_results(
        spark, json.as_integer(value), {"7": 7, '"7"': None, "7.5": None, "true": None}
    )
    assert_expression_results(
        spark,
        json.is_object(value),
        {"{}": True, '"{}"': False, "[]": False, "null": False},
    )
    assert_expression_results(
        spark,
        json.as_time(value),
        {"1.5": at("1970-01-01T00:00:01.5"), '"1.5"': None, "true": None},
    )


def test_extract_role_candidates(spark):
    cases = {
        "Sr. Backend Eng II (Hybrid), Payments": ("backend engineer", "payments"),
        "\tLEAD C++ DEVELOPER – Harbour - Urgent": ("c++ developer", "harbour"),
        "Senior Team Lead": ("team lead",),
        "Front-end Dev": ("front end developer",),
        "Graduate": ("graduate",),
        " (Remote) ": ("(remote)",),
        "Ref 4711 - Remote Contract Manager | Contract, Part-time": (
            "contract manager",
        ),
        "Senior Manager, Sales, Sydney": ("manager", "sales", "sales manager"),
    }
    assert_expression_results(spark, extract_role_candidates("value"), cases)
