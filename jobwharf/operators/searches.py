"""Match saved searches against rows at scale.

Companies and locations repeat across rows, and patterns repeat across searches. Each distinct pattern is therefore
evaluated only on the distinct values that pass a trigram index prefilter. All remaining steps are equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from jobwharf.operators.grams import find_pattern_matches
from jobwharf.operators.grouping import (
    Size,
    salted_skew_join,
    salted_lookup_join,
    unpivot_values,
)
from jobwharf.storage import write_and_read

_FIELDS = ("company", "location")


def searchable_values() -> Column:
    """Return a row's searchable fields as the struct ``values``."""
    return struct(col("company_name").alias("company"), "location").alias("values")


def match_patterns(searches: DataFrame, df: DataFrame) -> DataFrame:
    """Return the distinct pairs of valid search ``patterns`` and row ``values`` that match on both fields.

    An empty pattern matches everything and is the only pattern that matches a null value.
    """
    searches = searches.select("patterns").distinct()
    df = write_and_read(df.select("values").distinct())
    # Wrap each value in an array to make the joins null-safe.
    values = df.select(
        "values",
        unpivot_values(
            {name: array(f"values.{name}") for name in _FIELDS}, "field", "value"
        ),
    )

    # Match on the company pattern first. A search without one is matched on its location pattern alone.
    has_company_pattern = col("patterns.company") != ""
    keyed_searches = searches.select(
        "patterns",
        when(has_company_pattern, "company").otherwise("location").alias("field"),
        when(has_company_pattern, col("patterns.company"))
        .otherwise(col("patterns.location"))
        .alias("pattern"),
        when(has_company_pattern, nullif("patterns.location", lit(""))).alias("second"),
    )
    patterns = (
        keyed_searches.select("field", "pattern")
        .union(keyed_searches.select(lit("location"), "second").dropna())
        .distinct()
    )
    matches = write_and_read(find_pattern_matches(patterns, values))

    primary_matches = salted_skew_join(
        keyed_searches, matches, ["field", "pattern"], ["patterns"], ["value"]
    ).drop("pattern")
    primary_matches = write_and_read(primary_matches)
    pairs = salted_lookup_join(
        values,
        primary_matches,
        ["field", "value"],
        spread_by=["values"],
        lookup_rows=Size.of(primary_matches),
    )
    location_matches = matches.filter("field = 'location'").selectExpr(
        "pattern as second", "value as place"
    )
    pairs_with_location = pairs.withColumn("place", array("values.location"))
    matched_on_both = pairs_with_location.filter(isnotnull("second")).join(
        location_matches, ["second", "place"], "left_semi"
    )
    return (
        pairs.filter(isnull("second"))
        .select("patterns", "values")
        .union(matched_on_both.select("patterns", "values"))
    )
