"""Keyword rules that classify postings as Australian, and reports that evaluate those rules.

Terms are matched as substrings, so 'sa' also matches 'Visa'. Use ``keyword_hits`` and the whole-word columns
of ``classify_by_text`` to measure the impact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    size,
    try_divide,
    when,
)

from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.text import (
    contains_any,
    normalize_text,
    is_blank,
    is_filled,
    or_empty,
    string_array,
    find_whole_words,
)
from jobwharf.operators.grams import match_terms
from jobwharf.operators.grouping import salted_lookup_join, unpivot_values, last_per_key
from jobwharf.storage import write_and_read
from jobwharf.vocabulary import KNOWN_COMPANIES, MONITOR_KEYWORDS, REGION_KEYWORDS

# Maximum number of terms to inline as literals in the scan expression. Larger vocabularies use a join.
INLINE_TERMS = 2_000

# Known company slugs, as a sequence or a DataFrame with a ``slug`` column.
KnownSlugs = DataFrame | Sequence[str]

_COMPANY_FIELDS = ("company_name", "company_path")
_SEARCHED_FIELDS = ("company_name", "location", "description")
_SHORT_FIELDS = ("job_title", "company_name", "location", "department", "team")
_PROSE_FIELDS = ("description", "requirements", "benefits")


def known_slugs_to_df(spark: SparkSession, known: KnownSlugs) -> DataFrame:
    if isinstance(known, DataFrame):
        return known.select("slug")
    return spark.createDataFrame(pa.table({"slug": pa.array(known, pa.string())}))


def inline_slugs(known: KnownSlugs) -> list[str] | None:
    """Return the known slugs as a list, or None if there are more than ``INLINE_TERMS``."""
    if isinstance(known, DataFrame):
        known = [
            row.slug for row in known.select("slug").limit(INLINE_TERMS + 1).collect()
        ]
    return sorted(set(known)) if len(known) <= INLINE_TERMS else None


def _company_key() -> dict[str, Column]:
    return {"_name": or_empty("company_name"), "_path": or_empty("company_path")}


def _match_company_terms(companies: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct ``companies`` whose name or path contains a term, with the matches in a ``terms`` array."""
    return match_terms(companies, [lower("_name"), lower("_path")], terms)


def _any_field_contains(fields: Sequence[str], terms: Sequence[str]) -> Column:
    return reduce(or_, (contains_any(field, terms) for field in fields))


def classify_by_company(
    postings: DataFrame,
    known: KnownSlugs = KNOWN_COMPANIES,
    keywords: Sequence[str] = REGION_KEYWORDS,
) -> DataFrame:
    """Apply the main crawler's rule: the company name or path contains a known slug or a keyword.

    Adds ``is_australian`` and its ``reason``: 'no_name', 'known', 'keyword' or 'none'.
    """
    input_columns = postings.columns
    slugs = inline_slugs(known)
    if slugs is None:
        keyed = postings.withColumns(_company_key())
        terms = known_slugs_to_df(postings.sparkSession, known).toDF("term")
        matches = _match_company_terms(keyed.select("_name", "_path").distinct(), terms)
        postings = salted_lookup_join(
            keyed, matches, ["_name", "_path"], spread_by=input_columns, how="left"
        )
        is_known = isnotnull("terms")
    else:
        is_known = _any_field_contains(_COMPANY_FIELDS, slugs)
    reason = (
        when(or_empty("company_name") == "", "no_name")
        .when(is_known, "known")
        .when(_any_field_contains(_COMPANY_FIELDS, keywords), "keyword")
        .otherwise("none")
    )
    classified = postings.select(*input_columns, reason.alias("reason"))
    return classified.withColumn(
        "is_australian", col("reason").isin("known", "keyword")
    )


def mentions_region(keywords: Sequence[str] = REGION_KEYWORDS) -> Column:
    """Return the directory crawler's predicate: the company name, location or description contains a keyword."""
    return _any_field_contains(_SEARCHED_FIELDS, keywords)


def _region_words(keywords: Sequence[str]) -> Column:
    return find_whole_words(concat_ws(" ", *_SEARCHED_FIELDS), keywords)


def classify_by_text(
    postings: DataFrame, keywords: Sequence[str] = REGION_KEYWORDS
) -> DataFrame:
    """Add ``is_australian`` (the directory crawler's rule), the whole-word flag ``by_word`` and matched ``words``."""
    matched = postings.withColumns(
        {"is_australian": mentions_region(keywords), "words": _region_words(keywords)}
    )
    return matched.select(
        *postings.columns,
        "is_australian",
        (size("words") > 0).alias("by_word"),
        "words",
    )


def keyword_hits(
    postings: DataFrame, known: DataFrame, keywords: Sequence[str] = REGION_KEYWORDS
) -> DataFrame:
    """For each company-rule term, count matching postings and companies, and postings that no other term matches."""
    keyword_terms = postings.sparkSession.range(1).select(
        explode(string_array(keywords)).alias("term"), lit(False).alias("is_known")
    )
    kind = when(bool_or("is_known"), "known").otherwise("keyword")
    terms = (
        keyword_terms.union(known.select("slug", lit(True)))
        .groupBy("term")
        .agg(kind.alias("kind"))
    )

    companies = (
        postings.filter(is_filled("company_name"))
        .withColumns(_company_key())
        .groupBy("_name", "_path")
        .count()
    )
    slugs = inline_slugs(known)
    if slugs is None:
        matched = _match_company_terms(companies, terms)
    else:
        name = col("lower_name")
        path = col("lower_path")
        matched_terms = F.filter(
            string_array(sorted({*slugs, *keywords})),
            lambda t: name.contains(t) | path.contains(t),
        )
        lowercased = companies.withColumns(
            {"lower_name": lower("_name"), "lower_path": lower("_path")}
        )
        matched = with_columns_no_pushdown(lowercased, terms=matched_terms)
    hits = matched.select(
        "_name",
        "count",
        when(size("terms") == 1, col("count")).alias("sole"),
        explode("terms").alias("term"),
    )
    totals = hits.groupBy("term").agg(
        F.sum("count").alias("postings"),
        count_distinct("_name").alias("companies"),
        F.sum("sole").alias("sole"),
    )
    return terms.join(totals, "term", "left").fillna(0)


def find_field_value_mentions(postings: DataFrame) -> DataFrame:
    """Search all descriptions, requirements and benefits for every distinct value of the short fields.

    Returns one row per ``field`` and ``term`` with three posting counts: ``stated`` (the field equals the term),
    ``mentioned`` (the free text contains it) and ``fillable`` (it is mentioned and the field is blank). Matching
    ignores case and surrounding whitespace, and is substring-based like the keyword rules.
    """
    field_values = postings.select(
        unpivot_values(
            {name: normalize_text(name) for name in _SHORT_FIELDS}, "field", "term"
        )
    )
    vocabulary = write_and_read(
        field_values.filter("term != ''")
        .groupBy("field", "term")
        .agg(count("*").alias("stated"))
    )
    blank_counts = (
        count_if(is_blank(or_empty(name))).alias(name) for name in _SHORT_FIELDS
    )
    texts = postings.groupBy(*(lower(name).alias(name) for name in _PROSE_FIELDS))
    texts = texts.agg(count("*").alias("mentioned"), *blank_counts)

    hits = match_terms(texts, list(map(col, _PROSE_FIELDS)), vocabulary).withColumn(
        "term", explode("terms")
    )
    totals = hits.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("mentioned", *_SHORT_FIELDS))
    )
    field_totals = totals.select(
        "term",
        "mentioned",
        unpivot_values({name: name for name in _SHORT_FIELDS}, "field", "fillable"),
    )
    return vocabulary.join(field_totals, ["field", "term"], "left").fillna(0)


def classifier_agreement(
    postings: DataFrame, known: KnownSlugs = KNOWN_COMPANIES
) -> DataFrame:
    """Count postings and boards for each combination of company, text and monitoring rule results."""
    grouped = classify_by_company(postings, known).groupBy(
        col("is_australian").alias("by_company"),
        mentions_region().alias("by_text"),
        contains_any("company_name", MONITOR_KEYWORDS).alias("by_monitor"),
    )
    return grouped.agg(
        count("*").alias("postings"), count_distinct("company_path").alias("companies")
    )


def rule_accuracy(
    postings: DataFrame, labels: DataFrame, known: KnownSlugs = KNOWN_COMPANIES
) -> DataFrame:
    """Compute each rule's precision and recall against manual labels, using the latest record per labelled URL."""
    ground_truth = labels.filter(isnotnull("is_australian")).select(
        "job_url", col("is_australian").alias("label")
    )
    texts = postings.select("job_url", "record_id", "company_path", *_SEARCHED_FIELDS)
    labelled_urls = last_per_key(texts, ["job_url"], ["record_id"]).join(
        ground_truth, "job_url"
    )
    rules = {
        "company": "is_australian",
        "text": mentions_region(),
        "word": size(_region_words(REGION_KEYWORDS)) > 0,
        "monitor": contains_any("company_name", MONITOR_KEYWORDS),
    }
    predictions = classify_by_company(labelled_urls, known).select(
        "label", unpivot_values(rules, "rule", "verdict")
    )
    true_positives = count_if(col("verdict") & col("label"))
    return predictions.groupBy("rule").agg(
        count("*").alias("urls"),
        true_positives.alias("hits"),
        (count_if("verdict") - true_positives).alias("false_hits"),
        (count_if("label") - true_positives).alias("misses"),
        try_divide(true_positives, count_if("verdict")).alias("precision"),
        try_divide(true_positives, count_if("label")).alias("recall"),
    )


def company_run_counts(
    postings: DataFrame, known: KnownSlugs = KNOWN_COMPANIES
) -> DataFrame:
    """Roll up total and Australian posting counts at three ``scope`` levels: 'company' (per run), 'run' and 'all'."""
    name_counts = postings.groupBy("run_id", "company_path", "company_name").count()
    australian_count = when(col("is_australian"), col("count")).otherwise(0)
    company_totals = (
        classify_by_company(name_counts, known)
        .groupBy("run_id", "company_path")
        .agg(
            F.sum("count").alias("total_jobs"),
            F.sum(australian_count).alias("australian_jobs"),
        )
    )
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("total_jobs", "australian_jobs")
    ]
    run_totals = (
        company_totals.groupBy("run_id").agg(*sum_exprs).withColumn("scope", lit("run"))
    )
    grand_total = company_totals.agg(*sum_exprs).withColumn("scope", lit("all"))
    return (
        company_totals.select(lit("company").alias("scope"), "*")
        .unionByName(run_totals, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
    )
