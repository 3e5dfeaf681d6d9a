"""Multi-pattern text search using equi-joins on character n-grams.

A text that contains a search term contains all of its n-grams. Each term is therefore joined only on its rarest
n-gram, and only the resulting candidate texts are verified. There are no false negatives, and the verification cost
scales with the number of candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    explode,
    flatten,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.patterns import caseless, matches, extract_required_literals
from jobwharf.operators.grouping import Size, salted_skew_join, salted_lookup_join
from jobwharf.storage import write_and_read

# Terms are matched against prose, where short n-grams are not selective. Pattern literals are often short.
TERM_GRAM, PATTERN_GRAM = 5, 3

# A pattern is compiled once per block of about this many candidates.
_VALUES_PER_BLOCK = 1_000


def match_terms(
    df: DataFrame, text_cols: Sequence[Column], terms: DataFrame
) -> DataFrame:
    """Return the rows whose ``text_cols`` contain any ``term`` as a substring, with the matched ``terms`` sorted.

    Terms and texts may have any length and are compared exactly. Null texts never match, and null terms are ignored.
    """
    search_input = df.select(
        struct("*").alias("row"), array_compact(array(*text_cols)).alias("texts")
    )
    numbered = write_and_read(
        search_input.withColumn("number", monotonically_increasing_id())
    )
    pairs = find_term_candidates(extract_ngrams(numbered), terms)
    candidates = pairs.groupBy("number").agg(collect_set("term").alias("terms"))
    matched_terms = F.filter(
        "terms", lambda term: exists("texts", lambda text: text.contains(term))
    )
    verified = with_columns_no_pushdown(
        numbered.join(candidates, "number"), terms=matched_terms
    )
    return verified.filter(size("terms") > 0).select(
        "row.*", sort_array("terms").alias("terms")
    )


def extract_ngrams(df: DataFrame) -> DataFrame:
    """Return one row per ``number`` and distinct n-gram of its ``texts``.

    An n-gram starts at every position, so those near the end of a text are shorter.
    """
    return df.select("number", explode(_ngrams("texts", 1, TERM_GRAM)).alias("gram"))


def find_term_candidates(ngrams: DataFrame, terms: DataFrame) -> DataFrame:
    """Join the output of ``extract_ngrams`` to the terms to find candidate matches.

    A term shorter than ``TERM_GRAM`` joins on every n-gram that has it as a prefix.
    """
    counts = write_and_read(ngrams.groupBy("gram").count())
    terms = terms.select("term").distinct()
    is_short = F.length("term").between(1, TERM_GRAM - 1)
    term_ngrams = terms.filter(~is_short).withColumn(
        "gram", explode(_ngrams(array("term"), TERM_GRAM, TERM_GRAM))
    )
    prefixes = array_distinct(
        array(*(left("gram", lit(length)) for length in range(1, TERM_GRAM)))
    )
    prefix_matches = counts.withColumn("term", explode(prefixes)).join(
        terms.filter(is_short), "term", "left_semi"
    )
    probes = write_and_read(
        _select_rarest_ngram(term_ngrams, ["term"], counts)
        .unionByName(prefix_matches)
        .drop("count")
    )
    return salted_skew_join(
        ngrams, probes, ["gram"], ["number"], ["term"], right_rows=Size.of(probes)
    )


def find_pattern_matches(patterns: DataFrame, values: DataFrame) -> DataFrame:
    """Return the distinct ``(field, pattern, value)`` matches.

    Patterns must be valid. Each value is a single-element string array.
    """
    matched = F.filter("candidates", lambda value: matches(value[0], "pattern"))
    return (
        find_pattern_candidates(patterns, values)
        .select("field", "pattern", explode(matched).alias("value"))
        .distinct()
    )


def find_pattern_candidates(patterns: DataFrame, values: DataFrame) -> DataFrame:
    """Return blocks of ``candidates`` to evaluate for each ``field`` and ``pattern``.

    Each alternative of a pattern probes a trigram index of the values. A pattern that requires no trigram, or that
    uses uncommon syntax, falls back to all values.
    """
    values = values.select("field", "value").distinct()
    values = write_and_read(values.withColumn("id", monotonically_increasing_id()))
    value_trigrams = values.select("id", _explode_trigrams(array_compact("value")))
    alternatives = patterns.select(
        "field",
        "pattern",
        posexplode(extract_required_literals("pattern")).alias("way", "literals"),
    )
    required_trigrams = alternatives.select(
        "field", "pattern", "way", _explode_trigrams("literals")
    )
    counts = write_and_read(value_trigrams.groupBy("gram").count())
    probes = (
        _select_rarest_ngram(required_trigrams, ["field", "pattern", "way"], counts)
        .drop("way")
        .distinct()
    )
    probes = write_and_read(
        probes.withColumn("blocks", ceil(col("count") / _VALUES_PER_BLOCK))
    )

    probe_keys = probes.select("gram", "blocks").distinct()
    total_blocks = probes.agg(F.sum("blocks")).first()[0] or 0
    hits = salted_lookup_join(
        value_trigrams, probe_keys, ["gram"], spread_by=["id"], lookup_rows=total_blocks
    ).join(values, "id")
    block = pmod(xxhash64("id"), "blocks").alias("block")
    index = hits.groupBy("gram", block).agg(collect_list("value").alias("candidates"))
    block_probes = probes.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    joined = salted_skew_join(
        index, block_probes, ["gram", "block"], ["block"], ["pattern"]
    )
    return joined.select("field", "pattern", "candidates")


def _ngrams(texts: Column | str, min_len: int, max_len: int) -> Column:
    """Return the distinct n-grams of an array of texts, always including the empty one, which matches every text."""
    ngrams = transform(
        texts,
        lambda text: regexp_extract_all(
            text, lit(f"(?s)(?=(.{{{min_len},{max_len}}})).")
        ),
    )
    return array_distinct(array_append(flatten(ngrams), ""))


def _explode_trigrams(texts: Column | str) -> Column:
    """Explode an array of texts into case-insensitive trigrams, each prefixed with the row's ``field``."""
    trigrams = _ngrams(transform(texts, caseless), PATTERN_GRAM, PATTERN_GRAM)
    return explode(
        transform(trigrams, lambda trigram: concat_ws(":", "field", trigram))
    ).alias("gram")


def _select_rarest_ngram(
    ngrams: DataFrame, keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Select the ``gram`` with the lowest ``count`` per key, dropping keys with an n-gram that occurs in no text."""
    with_counts = salted_lookup_join(
        ngrams,
        counts,
        ["gram"],
        spread_by=keys,
        how="left",
        lookup_rows=Size.of(counts),
    )
    rarest = (
        with_counts.fillna(0, "count")
        .groupBy(*keys)
        .agg(F.min(struct("count", "gram")).alias("rarest"))
    )
    return rarest.select(*keys, "rarest.*").filter("count > 0")
