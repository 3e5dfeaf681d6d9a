"""Pseudonymize personal data (PII) with realistic surrogates, using only Spark SQL expressions."""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobwharf.llm.entities import (
    has_identifiers,
    format_like_mention,
    classify_mention,
    mention_pattern,
    normalize_mention,
)
from jobwharf.llm.frames import unpack_row, pack_row
from jobwharf.llm.names import GIVEN_NAMES, GivenNames, find_people
from jobwharf.llm.surrogate_values import generate_surrogates, keyed_hash
from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.storage import write_and_read

_SPANS_TYPE = "array<struct<kind: string, start: int, length: int>>"
_ENTITY_KEYS = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII throughout ``text`` and add the ``surrogates`` spans (``kind``, zero-based ``start``, ``length``).

    Detects email and IP addresses; phone, card, social security and bank account numbers; and the names that
    ``find_people`` learns from the input. Surrogates preserve the mention's separators, case, script and checksum
    validity. A name in ``given_names`` maps to another with the same script and gender. So does a name whose gender is
    inferred from a title, falling back to synthetic names of that gender once the list is exhausted. Other names keep
    any gendered suffix.

    Each entity maps to one surrogate across the table regardless of formatting, including a standalone surname in a
    text that also contains the full name. Surrogates are unique per entity and never equal a detected value, except
    that given names are permuted among themselves. Runs with the same ``key`` produce the same surrogate for every
    entity without a collision. The key appears in query plans, so treat event logs as equally sensitive.

    Texts without PII, including null and empty ones, are returned unchanged. Texts and mentions may be any length.
    Rows need no id and may be duplicates. Other columns pass through, but an existing ``surrogates`` column is
    overwritten. Empty input produces empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = col("row.text")
    packed_df = docs.select(pack_row()).withColumns(
        {"digest": xxhash64(text), "spread": xxhash64(to_json("row"))}
    )
    people = find_people(packed_df.select("digest", text.alias("text")), given_names)
    names_df = people.mentions.groupBy("digest").agg(
        collect_list("spelling").alias("names")
    )
    with_names_df = salted_lookup_join(
        packed_df,
        names_df,
        ["digest"],
        spread_by=["spread"],
        how="left",
        lookup_rows=people.mentions.count(),
    )
    pattern = when(
        isnotnull("names") | has_identifiers(text), mention_pattern(col("names"))
    ).alias("pattern")
    with_pattern_df = write_and_read(
        with_names_df.select(
            "row", pattern, monotonically_increasing_id().alias("number")
        )
    )

    flagged_df = with_pattern_df.filter(isnotnull("pattern"))
    mentions_df = write_and_read(_mentions(flagged_df))
    genders_df = people.parts.select(
        lit("name").alias("kind"), col("word").alias("value"), "gender"
    )
    mapping_df = assign_surrogates(
        mentions_df.select(*_ENTITY_KEYS)
        .distinct()
        .join(genders_df, _ENTITY_KEYS, "left"),
        key,
        given_names,
    )
    replacements_df = salted_lookup_join(
        mentions_df,
        mapping_df,
        _ENTITY_KEYS,
        spread_by=["number"],
        lookup_rows=mapping_df.count(),
    )

    unchanged_df = with_pattern_df.filter(isnull("pattern")).select(
        "row", array().cast(_SPANS_TYPE).alias("surrogates")
    )
    return unpack_row(
        unchanged_df.unionByName(_apply_surrogates(flagged_df, replacements_df)),
        ["surrogates"],
    )


def assign_surrogates(
    entities_df: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct entity (``kind``, ``value``, nullable ``gender``).

    Retries until each candidate is neither a real value nor already assigned. Collisions within an attempt are resolved
    in favour of the smallest value. Candidates get longer after repeated collisions, so the loop eventually terminates.
    """
    entities_df = write_and_read(entities_df)
    name_mapping_df = _build_name_mapping(entities_df.sparkSession, given_names, key)
    assigned_df = write_and_read(
        name_mapping_df.join(entities_df, _ENTITY_KEYS, "left_semi")
    )
    pending_df = entities_df.join(assigned_df, _ENTITY_KEYS, "left_anti")
    for attempt in count():
        reserved_df = (
            assigned_df.select("kind", "surrogate")
            .union(entities_df.select(*_ENTITY_KEYS))
            .distinct()
        )
        by_candidate = generate_surrogates(
            pending_df, key, attempt, given_names
        ).groupBy("kind", "surrogate")
        accepted_df = write_and_read(
            by_candidate.agg(F.min("value").alias("value")).join(
                reserved_df, ["kind", "surrogate"], "left_anti"
            )
        )
        assigned_df = assigned_df.unionByName(accepted_df)
        pending_df = write_and_read(
            pending_df.join(accepted_df, _ENTITY_KEYS, "left_anti")
        )
        if pending_df.isEmpty():
            return assigned_df


def _build_name_mapping(
    spark: SparkSession, given_names: GivenNames, key: str
) -> DataFrame:
    """Build a cyclic permutation of each group of given names, ordered by keyed hash.

    A name in several groups belongs to the last. Single-name groups are omitted, so their surrogates are generated
    like those of surnames.
    """
    group_by_name = {
        name.lower(): group_id
        for group_id, names in enumerate(given_names.values())
        for name in names
    }
    columns = {
        "value": pa.array(group_by_name.keys(), pa.string()),
        "ring": pa.array(group_by_name.values(), pa.int32()),
    }
    group_window = Window.partitionBy("ring").orderBy(keyed_hash(key, "value"))
    next_name = coalesce(
        lead("value").over(group_window), first("value").over(group_window)
    )
    names_df = spark.createDataFrame(pa.table(columns)).coalesce(1)
    mapping_df = names_df.select(
        lit("name").alias("kind"), "value", next_name.alias("surrogate")
    )
    return mapping_df.filter("value != surrogate")


def _mentions(flagged_df: DataFrame) -> DataFrame:
    """Extract each mention with its row id (``number``), index (``place``), preceding ``gap`` length and entity key."""
    text = col("row.text")
    pattern = col("pattern")
    gap_lengths = transform(split(text, pattern), lambda gap: F.length(gap))
    pairs = arrays_zip(
        regexp_extract_all(text, pattern, 0).alias("mention"), gap_lengths.alias("gap")
    )
    exploded_df = flagged_df.select(
        "number", posexplode(pairs).alias("place", "pair")
    ).select("number", "place", "pair.*")
    classified_df = exploded_df.filter(isnotnull("mention")).withColumn(
        "kind", classify_mention(col("mention"))
    )
    return classified_df.withColumn(
        "value", normalize_mention(col("mention"), col("kind"))
    )


def _apply_surrogates(flagged_df: DataFrame, mentions_df: DataFrame) -> DataFrame:
    formatted_df = mentions_df.withColumn(
        "new", format_like_mention(col("mention"), col("kind"), col("surrogate"))
    )
    length = F.length("new")
    end = F.sum(col("gap") + length).over(Window.partitionBy("number").orderBy("place"))
    spans_df = formatted_df.withColumn("start", (end - length).cast("int"))
    edit = struct(
        "place", "new", struct("kind", "start", length.alias("length")).alias("span")
    )
    edits_df = spans_df.groupBy("number").agg(
        sort_array(collect_list(edit)).alias("edits")
    )

    parts = zip_with(
        split("row.text", col("pattern")),
        "edits.new",
        lambda gap, surrogate: concat_ws("", gap, surrogate),
    )
    updated_row = col("row").withField("text", array_join(parts, ""))
    return flagged_df.join(edits_df, "number", "left").select(
        when(isnull("edits"), col("row")).otherwise(updated_row).alias("row"),
        coalesce("edits.span", array().cast(_SPANS_TYPE)).alias("surrogates"),
    )
