"""Approximate aggregations that shuffle compact sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.text import null_if_empty
from jobwharf.functions.times import parse_iso, utc_date
from jobwharf.operators.grouping import unpivot_values

# Sketches of 2^14 entries have a standard error of 0.8%.
_LOG_SKETCH_SIZE = 14

# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
_TRACKED_VALUES = 10_000
_MERGE_GROUPS = 256

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_serving_stats(profiles: DataFrame) -> DataFrame:
    """Count profiles and estimate distinct URLs, companies and locations, per city and overall.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect the estimates.
    """
    fields_by_metric = {
        "urls": "job_url",
        "companies": "company_name",
        "locations": "location",
    }
    # Prefix the values because the sketch ignores empty strings.
    sketches = (
        theta_sketch_agg(concat(lit("="), field), _LOG_SKETCH_SIZE).alias(name)
        for name, field in fields_by_metric.items()
    )
    city = coalesce("city", lit("other")).alias("city")
    cities = profiles.groupBy(city).agg(count("*").alias("jobs"), *sketches)
    overall = cities.agg(
        coalesce(F.sum("jobs"), lit(0)),
        *(theta_union_agg(name, _LOG_SKETCH_SIZE) for name in fields_by_metric),
    )
    scopes = cities.select(lit("city").alias("scope"), "*").union(
        overall.select(lit("all"), lit("all"), "*")
    )
    return scopes.withColumns(
        {name: theta_sketch_estimate(name) for name in fields_by_metric}
    )


def approx_top_values(
    postings: DataFrame,
    fields: Sequence[str] = ("job_title", "company_name", "location"),
    min_share: float = 0.0045,
) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of a field's non-null rows, with their counts.

    The default is midway between 0.4% and 0.5%, with a margin on each side larger than the sketch's error bound.
    Per-task sketches are merged in two stages so that no single task has to merge them all.
    """
    max_tracked = lit(_TRACKED_VALUES)
    values = postings.select(
        unpivot_values({field: field for field in fields}, "field", "value")
    ).filter(isnotnull("value"))
    partial_sketches = (
        values.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged = partial_sketches.groupBy("field").agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total"),
    )
    estimates = inline(
        call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    ).alias("label", "cnt")
    return merged.select("field", estimates, "total").filter(
        col("cnt") >= min_share * col("total")
    )


def description_length_quantiles(postings: DataFrame) -> DataFrame:
    """Return the maximum and approximate quantiles (0.01% rank error) of description length per landing month."""
    length = coalesce(F.length("description"), lit(0))
    quantiles = percentile_approx(length, list(_QUANTILES.values()), accuracy=10_000)
    return postings.groupBy(trunc(utc_date("landed_at"), "month").alias("month")).agg(
        count("*").alias("postings"),
        F.max(length).alias("max_length"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def rolling_distinct_postings(postings: DataFrame, window_days: int = 30) -> DataFrame:
    """Count sightings and estimate distinct URLs and boards over a trailing window, for each day with sightings.

    Rows are aggregated into daily sketches once. Only those sketches are replicated across the windows they fall in.
    """
    fields_by_metric = {"urls": "job_url", "boards": "company_path"}
    dated = with_columns_no_pushdown(
        postings, day=utc_date(parse_iso("scraped_at"))
    ).filter(isnotnull("day"))
    daily = dated.groupBy("day").agg(
        count("*").alias("sightings"),
        *(
            hll_sketch_agg(null_if_empty(field), _LOG_SKETCH_SIZE).alias(name)
            for name, field in fields_by_metric.items()
        ),
    )
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
    windows = exploded.groupBy(date_add("day", "age").alias("day")).agg(
        F.min("age").alias("least_age"),
        F.sum("sightings").alias("sightings"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in fields_by_metric
        ),
    )
    return windows.filter("least_age = 0").drop("least_age")
