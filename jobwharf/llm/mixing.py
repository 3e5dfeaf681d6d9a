"""Mix sources to target weights using full epochs followed by weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponentially distributed key with its
quality as the rate. Documents are selected in key order until their source's remaining token budget is exhausted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from jobwharf.llm.frames import uniform_hash, unpack_row, pack_row
from jobwharf.operators.grouping import salted_lookup_join, get_shuffle_partitions
from jobwharf.storage import write_and_read

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-9, 1e9


def prose_quality(text: Column | str) -> Column:
    """Return a cheap quality score: 1 for plain prose, decreasing to 0.05 as the markup symbol ratio nears 10%."""
    symbol_ratio = try_divide(
        regexp_count(text, lit(r"[#$%&*<=>^_{|}~]")), octet_length(text)
    )
    return greatest(1 - 10 * symbol_ratio, lit(0.05))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column | None = None,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``docs`` must have ``doc_id`` and ``source``, and ``size`` is a document's token count. The token ``budget``
    defaults to the corpus size and is allocated in proportion to ``weights`` (``source``, ``weight``). Each target
    is capped at ``max_epochs`` times the source size, with the excess redistributed to the other sources. Documents
    are never split, so each source ends within half a document of its target. Texts are shuffled only if there are
    too many sources to broadcast.

    Returns every row with ``source_size``, ``target`` and ``copies``, overwriting any existing columns of those
    names. Null is treated as a regular source. Sources without a positive weight get no copies, and multiple weights
    for a source are summed. Null or negative sizes count as 0, and documents whose quality is not a positive number
    are sampled last. Duplicate rows are all counted, and rows with equal sampling keys are included or excluded
    together. Empty input produces empty output.
    """
    size = greatest(size.cast("long"), lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    sampling_key = _exponential_key(
        lit(1.0) if quality is None else quality, seed
    ).alias("key")

    keyed_docs = write_and_read(
        docs.select(source_key, sampling_key, size.alias("size"))
    )
    source_sizes = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = write_and_read(
        source_sizes.join(source_weights, "origin", "left").fillna(0.0, "weight")
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _with_token_targets(sources, budget, max_epochs).withColumn(
        "epochs", epochs
    )
    remaining_budgets = targets.select(
        "origin", (col("target") - col("epochs") * col("source_size")).alias("rest")
    )
    plan = write_and_read(
        targets.join(_find_cutoff_keys(keyed_docs, remaining_budgets), "origin", "left")
    )

    docs_with_plan = salted_lookup_join(
        docs.select(pack_row(), source_key, sampling_key),
        plan,
        ["origin"],
        ["key"],
        lookup_rows=plan.count(),
    )
    copies = col("epochs") + when(col("key") <= col("last_key"), 1).otherwise(0)
    return unpack_row(
        docs_with_plan.withColumn("copies", copies.cast("int")),
        ["source_size", "target", "copies"],
    )


def repeat_copies(docs: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered by a 1-based ``epoch`` column."""
    return docs.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(1), "copies"))
    )


def _exponential_key(quality: Column, seed: int) -> Column:
    rate = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_LEAST_QUALITY))
    return -log(uniform_hash(seed, "doc_id")) / least(rate, lit(_GREATEST_QUALITY))


def _with_token_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: raise tokens per unit weight until uncapped sources exhaust the budget."""
    cap = col("source_size") * float(max_epochs)
    total_budget = F.sum("source_size") if budget is None else lit(float(budget))
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight > cap
        remaining_budget = total_budget - F.sum(when(is_capped, cap).otherwise(0.0))
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight * (1 + 1e-14)
        ):
            return sources.withColumn(
                "target", least(col("weight") * tokens_per_weight, cap)
            )
        tokens_per_weight = next_tokens_per_weight


def _find_cutoff_keys(keyed_docs: DataFrame, remaining_budgets: DataFrame) -> DataFrame:
    """Find each source's largest key whose cumulative token midpoint is within the remaining budget (``rest``).

    The prefix sum is computed across key buckets and then within the boundary bucket where the budget runs out.
    Buckets have equal width on a log scale, where an exponential key's density is bounded by 1/e for any rate. This
    limits skew: even if a source has a third of all rows, no bucket exceeds one task's share of the rows.
    """
    bucketed = keyed_docs.withColumn(
        "slice", floor(log("key") * get_shuffle_partitions(keyed_docs) / (3 * math.e))
    )
    buckets = bucketed.groupBy("origin", "slice").agg(
        F.sum("size").alias("size"), F.max("key").alias("key")
    )
    available_tokens = col("rest") - _cumulative_size_before(["origin"], "slice")
    eligible_buckets = (
        buckets.join(remaining_budgets, "origin")
        .withColumn("room", available_tokens)
        .filter("room > 0")
    )

    boundary_buckets = eligible_buckets.filter("size > room").select(
        "origin", "slice", "room"
    )
    key_sizes = bucketed.groupBy("origin", "slice", "key").agg(
        F.sum("size").alias("size")
    )
    midpoint = _cumulative_size_before(["origin", "slice"], "key") + col("size") / 2
    boundary_keys = (
        key_sizes.join(boundary_buckets, ["origin", "slice"])
        .withColumn("midpoint", midpoint)
        .filter("midpoint < room")
    )

    selected_keys = (
        eligible_buckets.filter("size <= room")
        .select("origin", "key")
        .union(boundary_keys.select("origin", "key"))
    )
    return selected_keys.groupBy("origin").agg(F.max("key").alias("last_key"))


def _cumulative_size_before(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("size")
