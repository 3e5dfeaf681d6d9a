"""Tests that n-gram joins match a brute-force search while checking far fewer candidates."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, regexp_extract_all, size

from jobwharf.functions.patterns import (
    caseless,
    is_valid_pattern,
    matches,
    ways_to_match,
)
from jobwharf.operators import grams, grouping
from tests.support import assert_rows_equal, frame


def generate_random_texts(seed, alphabet, count, lengths):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def searches(spark, patterns, values):
    patterns = frame(
        spark,
        "field string, pattern string",
        [("company", pattern) for pattern in patterns],
    )
    values = frame(
        spark,
        "field string, value array<string>",
        [("company", [value]) for value in values],
    )
    return patterns.filter(is_valid_pattern(col("pattern"))), values


@pytest.mark.parametrize("broadcast_rows", [0, grouping.BROADCAST_ROWS])
def test_match_terms_handles_any_term_and_text_length(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", broadcast_rows)
    texts = [
        *generate_random_texts(1, "ab🍜\n", 150, range(30)),
        None,
        "ab" * 100_000 + "needle",
    ]
    rows = [*zip(texts, texts[::-1]), (None, None), ("aa", "aaa"), ("aa", "aaa")]
    terms = [
        *generate_random_texts(2, "ab🍜\n", 200, range(12)),
        "aaaaa",
        "bneedle",
        "absent",
    ]
    input_df = frame(spark, "number string, row string", rows)
    vocabulary = frame(spark, "term string", zip([*terms, None]))
    actual = grams.match_terms(input_df, [col("number"), col("row")], vocabulary)

    expected_terms = (
        sorted(
            {
                term
                for term in terms
                for text in row
                if text is not None and term in text
            }
        )
        for row in rows
    )
    assert_rows_equal(
        actual,
        [
            (*row, row_terms)
            for row, row_terms in zip(rows, expected_terms)
            if row_terms
        ],
    )


def test_term_candidates_stay_selective_across_term_lengths(spark):
    names = generate_random_texts(3, "bcdfghklmnprstvz", 1_000, range(6, 46))
    texts = [
        (index, [f"we work with the {name} group every day"])
        for index, name in enumerate(names)
    ]
    ngrams = grams.extract_ngrams(
        frame(spark, "number bigint, texts array<string>", texts)
    )
    assert ngrams.count() <= sum(len(text) + 1 for _, (text,) in texts)
    terms = frame(spark, "term string", [(f"the {name} group",) for name in names])
    assert (
        len(names)
        <= grams.find_term_candidates(ngrams, terms).count()
        < 1.1 * len(names)
    )


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        ("group|labs", [{"group"}, {"labs"}]),
        (r"^(syd|mel)ney.*\.au$", [{"sydney", ".au"}, {"melney", ".au"}]),
        ("colou?r [a-z]{2}x{0,3}", [{"colo", "r "}]),
        ("a(?:bc)+d", [{"abc", "bcd"}]),
        ("perth|", [{"perth"}, set()]),
        ("(?!abc)def", [{"def"}]),
        ("(?<!north |south )syd(?=n)ney", [{"sydney"}]),
        (r"\Qa|b\E", [{"a|b"}]),
        (r"\Qc++\E? \\Q.\Q(au", [{"c+", r" \Q", "(au"}]),
        ("(?i)per(?-i:th)", [{"perth"}]),
        (r"(?<name>ab)c\k<name>d\12(?>ef)", [{"abc", "d", "ef"}]),
        ("(?x)a b c", [set()]),
        (r"\x61bcd", [set()]),
    ],
)
def test_required_literals(pattern, literals):
    assert [
        set(alternative) - {""} for alternative in ways_to_match(pattern)
    ] == literals


def test_index_matches_brute_force_regex_search(spark):
    fragments = [
        *"aaabbAİßς",
        "ab",
        "aab",
        "ba",
        *"|().?*+^$",
        "(?:",
        "(ab|ba)",
        "{2}",
        "{0,1}",
        "[ab]",
        r"\.",
        r"\b",
    ]
    edge_cases = [
        "",
        "(?-i)aab",
        "(?x)a a b",
        r"(a)\1b",
        "(?<!b)aab",
        r"\x61ab",
        "[]aab]",
        "[a[b]]ab",
        "(a|b)" * 9,
        "😀😀😀?",
    ]
    patterns = [
        *generate_random_texts(4, fragments, 1_500, range(1, 8)),
        *edge_cases,
        "ccc|" * 600 + "aab",
    ]
    values = [*generate_random_texts(5, "aaabbbABiIıẞΣσ.", 300, range(9)), None, "😀😀"]
    patterns, values = searches(spark, patterns, values)
    expected = patterns.join(values, "field").filter(
        matches(col("value")[0], "pattern")
    )
    assert_rows_equal(grams.find_pattern_matches(patterns, values), expected.distinct())


def test_index_matches_brute_force_for_flags_quoting_lookarounds_and_backreferences(
    spark,
):
    fragments = [
        "a",
        "ab",
        "aab",
        "bA",
        *"|().?*+",
        "{0}",
        "(?i)",
        "(?-i)",
        "(?s:a.b)",
        "(?=ab)",
        "(?!",
        "(?<=a|bb)",
    ]
    fragments += [
        "(?<!ab)",
        "(?>a|ab)",
        "(?<n>ab)",
        r"\k<n>",
        r"\1",
        "1",
        r"\Q",
        r"\E",
        r"\Qa.\E",
        "\\",
        "[a",
        "]",
    ]
    patterns = generate_random_texts(7, fragments, 6_000, range(2, 7))
    values = generate_random_texts(8, "aaabbbA.1|", 200, range(12))
    patterns, values = searches(spark, patterns, values)
    expected = patterns.join(values, "field").filter(
        matches(col("value")[0], "pattern")
    )
    assert_rows_equal(grams.find_pattern_matches(patterns, values), expected.distinct())


def test_case_folding_is_consistent_with_case_insensitive_regex(spark):
    cased_chars = "".join(
        char for char in map(chr, range(0x20000)) if char.lower() != char.upper()
    )
    characters = frame(spark, "text string", zip(cased_chars))
    case_variants = regexp_extract_all(
        lit(cased_chars), concat(lit("(?iu)"), "text"), 0
    )
    pairs = characters.withColumn("equal", explode(case_variants))
    assert pairs.count() > 2 * len(cased_chars) * 0.9
    assert_rows_equal(pairs.filter(caseless(col("text")) != caseless(col("equal"))), [])


def test_only_unindexable_patterns_require_full_scan(spark):
    names = generate_random_texts(6, "bcdfghklmnprstvzaeiou", 3_000, [9])
    patterns = [f"^{name[:6]}.* (group|labs)$" for name in names] + ["(?=b)b"]
    candidates = grams.find_pattern_candidates(
        *searches(spark, patterns, [f"{name} Group" for name in names])
    )
    candidate_counts = dict(
        candidates.groupBy(col("pattern") == patterns[-1])
        .agg(F.sum(size("candidates")))
        .collect()
    )
    assert candidate_counts[True] == len(names)
    assert len(names) <= candidate_counts[False] < 3 * len(names)
