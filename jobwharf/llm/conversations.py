"""Conversation repair, so that user and assistant turns alternate after at most one system message.

Conversations are parsed in bounded-length segments that contain roles and faults but no text. When a conversation
has several segments, each is parsed from every parser state (stack top). The segment summaries are combined by tree
reduction, and a top-down pass then selects the states at segment boundaries. This produces the same repair as a
sequential parse while keeping task size bounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import batched, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from jobwharf.llm.arrays import unpack_string_array
from jobwharf.llm.frames import unpack_row, pack_row, to_valid_utf8
from jobwharf.llm.role_grammar import (
    END,
    SPEAKERS,
    START,
    STATES,
    EditCosts,
    find_cheapest_repairs,
)
from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.operators.ordering import OrderedGroups
from jobwharf.storage import write_and_read

SEGMENT_ROWS = 5_000
# Maximum number of segment or group summaries combined in one task.
FAN_IN = 1_000
FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"
_VALID_TRANSITIONS = ("su", "ua", "au")
_TOTAL_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SUMMARY_BATCH_SIZE = 10_000

_SEGMENT_PATH_TYPE = pa.struct(
    {
        "entry": pa.string(),
        "exit": pa.string(),
        "cost": pa.int64(),
        "steps": pa.int64(),
        "kept": pa.int64(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conversation": pa.string(),
        "segment": pa.int64(),
        "crossings": pa.list_(_SEGMENT_PATH_TYPE),
    }
)
_DEFAULT_ROUTE = {"entry": START, "exit": END, "steps_before": 0, "kept_before": 0}
_ROUTE_SCHEMA = pa.schema(
    {
        "conversation": pa.string(),
        "segment": pa.int64(),
        "entry": pa.string(),
        "exit": pa.string(),
        "steps_before": pa.int64(),
        "kept_before": pa.int64(),
    }
)
_STEP_TYPE = pa.struct(
    {
        "offset": pa.int32(),
        "kept": pa.int32(),
        "edit": pa.string(),
        "speaker": pa.string(),
        "fault": pa.string(),
        "cost": pa.int64(),
    }
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the minimum-cost repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Return one row per edit, with the input columns plus the following, which overwrite columns of the same name:

    - ``step``: the edit's zero-based index in its conversation; ``position``: its index among non-deleted rows.
    - ``edit`` and its ``cost``: 'K' keeps the row, 'R' relabels it as user or assistant, 'D' deletes it, and 'I'
      inserts a turn with empty text and nulls in the other columns. Cost ties are broken by these edit codes.
    - ``fault``: the first that applies of 'blank' (null or whitespace-only), 'duplicate' (same role and text as an
      earlier row) and 'truncated' (no final ``.``, ``!`` or ``?``), or null. Blanks and duplicates are always deleted.
    - ``old_role``: the original role; ``illegal``: whether the transition to the next input row's role is invalid.
    - ``gaps``: the count of missing turn numbers between this row and the next input row.

    Roles are matched by first letter, so a null or unrecognised role is never kept unchanged. Rows are ordered by turn
    (nulls first), then role and text; repeated rows count as duplicates. Rows with a null ID form one conversation.
    Texts can be any length, and are shuffled once and never collected. Empty input produces an empty result.
    """
    if min(costs) < 0 or costs.insert == 0 or segment_rows < 1:
        raise ValueError(
            "costs must not be negative, and an insertion and a segment must be more than nothing"
        )
    if fan_in < 2:
        raise ValueError(f"a task must take at least two segments, not {fan_in}")
    rows = write_and_read(_annotate_turns(turns))
    groups = _order_turns(rows)
    numbered = write_and_read(groups.rows().drop("text", "own"))
    segments = write_and_read(_build_segments(numbered, segment_rows))
    routed = segments.join(
        _find_routes(segments, costs, fan_in), ["conversation", "segment"], "left"
    ).fillna(_DEFAULT_ROUTE)
    script_udf = arrow_udf(
        lambda *columns: _build_edit_scripts(costs, *columns),
        from_arrow_type(pa.list_(_STEP_TYPE)),
    )
    steps = routed.select(
        "*", posexplode(script_udf("tokens", "entry", "exit")).alias("index", "action")
    ).select(
        "conversation",
        (col("segment") * segment_rows + col("action.offset") + 1).alias("place"),
        (col("steps_before") + col("index")).alias("step"),
        when(col("action.edit") != "D", col("kept_before") + col("action.kept")).alias(
            "position"
        ),
        "action.*",
    )
    return _apply_edits(
        _attach_rows(
            steps.join(numbered, ["conversation", "place"]), rows, has_hot=groups.sliced
        )
    )


def get_repaired_turns(steps: DataFrame) -> DataFrame:
    """Return the non-deleted turns from ``repair_conversations``, with ``turn`` renumbered from 0."""
    retained = steps.where("edit != 'D'").withColumn("turn", col("position"))
    return retained.drop(
        "step", "position", "edit", "cost", "fault", "old_role", "illegal", "gaps"
    )


def summarise_repairs(steps: DataFrame) -> DataFrame:
    """Return one row per conversation with its missing turn count (``gaps``), fault counts and repair details.

    ``audit`` is the sequence of edit codes, and ``repaired_sha256`` is the digest of the remaining ``role:text`` lines.
    Partial digests cannot be merged, so each conversation streams through one task, which buffers only its audit.
    """
    line = concat(
        when(col("position") > 0, "\n").otherwise(""), "role", lit(":"), "text"
    )
    line = when(col("edit") != "D", line).otherwise("").cast("binary")
    flagged = steps.withColumns(
        {fault: col("fault").eqNullSafe(fault) for fault in FAULTS}
    )
    lines = flagged.select(
        "conv_id", "step", "edit", line.alias("line"), *_TOTAL_COLUMNS
    )
    # Spark skips this shuffle if the repair output is already partitioned by conv_id.
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    schema = pa.schema(
        {"conv_id": to_arrow_type(steps.schema["conv_id"].dataType)}
        | dict.fromkeys(_TOTAL_COLUMNS, pa.int64())
        | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
    )
    keyed = sorted_lines.drop("step").withColumn("conversation", _conversation_key())
    return keyed.mapInArrow(
        partial(_summarise_batches, schema), from_arrow_schema(schema)
    )


def _conversation_key() -> Column:
    """Return a non-null join key derived from ``conv_id``."""
    return to_json(array("conv_id"))


def _annotate_turns(turns: DataFrame) -> DataFrame:
    """Pack each input row into ``row`` and add a row ID and the columns the parser needs."""
    initial = substring("role", 1, 1)
    return turns.select(
        pack_row(),
        monotonically_increasing_id().alias("row_id"),
        _conversation_key().alias("conversation"),
        "conv_id",
        "turn",
        "role",
        when(initial.isin("s", *SPEAKERS), initial).otherwise("?").alias("initial"),
        right(rtrim(to_valid_utf8("text"), lit(_WHITESPACE)), lit(1)).alias("ending"),
        unhex(coalesce(sha2("text", 256), lit(""))).alias("digest"),
    )


def _order_turns(rows: DataFrame) -> OrderedGroups:
    """Add a one-based row number per conversation (``place``) and the next row's role initial and turn (``next``).

    Text is included in the sort only as a tiebreaker, where rows with the same turn and role have different texts.
    """
    hashed = rows.withColumn("slot", xxhash64("conversation", "turn", "role"))
    ties = hashed.groupBy("slot").agg(
        (F.min(xxhash64("digest")) != F.max(xxhash64("digest"))).alias("is_tied")
    )
    ties = write_and_read(ties.where("is_tied"))
    keys = rows.drop("row")
    sort_columns = ["turn", "role"]
    if count := ties.count():
        texts = salted_lookup_join(
            hashed, ties, ["slot"], spread_by=["row_id"], lookup_rows=count
        ).select("row_id", "row.text")
        keys = keys.join(texts, "row_id", "left")
        sort_columns = [*sort_columns, "text"]
    keys = keys.withColumn(
        "own", struct("initial", col("turn").cast("long").alias("turn"))
    )
    groups = OrderedGroups.of(
        keys, "conversation", [*sort_columns, "row_id"], sized_by=rows
    )
    return groups.with_number("place").with_next("own", "next")


def _build_segments(numbered: DataFrame, segment_rows: int) -> DataFrame:
    """Group rows into segments whose ``tokens`` encode each row as the initials of its role and fault."""
    first_seen = numbered.groupBy("conversation", "role", "digest").agg(
        F.min("place").alias("place")
    )
    first_seen = first_seen.select("conversation", "place", lit(True).alias("is_first"))
    fault = (
        when(col("ending") == "", "b")
        .when(isnull("is_first"), "d")
        .when(~col("ending").isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    tokens = sort_array(
        collect_list(struct("place", concat("initial", fault).alias("token")))
    )
    segment = expr(f"(place - 1) div {segment_rows}").alias("segment")
    return (
        numbered.join(first_seen, ["conversation", "place"], "left")
        .groupBy("conversation", segment)
        .agg(
            array_join(tokens["token"], "").alias("tokens"),
            bool_or(isnull("next.initial")).alias("is_last"),
        )
    )


def _decode_tokens(tokens: str) -> list[tuple[str, str | None]]:
    faults = {fault[0]: fault for fault in FAULTS}
    return list(zip(tokens[0::2], map(faults.get, tokens[1::2])))


def _find_routes(segments: DataFrame, costs: EditCosts, fan_in: int) -> DataFrame:
    """Find each segment's entry and exit states in the optimal repair, for multi-segment conversations only."""
    paths_udf = arrow_udf(
        lambda *columns: _compute_segment_paths(costs, *columns),
        from_arrow_type(pa.list_(_SEGMENT_PATH_TYPE)),
    )
    multi_segment = segments.where("segment > 0 or not is_last")
    summaries = multi_segment.select(
        "conversation", "segment", paths_udf("tokens", "is_last").alias("crossings")
    )
    return _route_recursively(
        summaries, segments.agg(F.max("segment")).first()[0] or 0, fan_in
    )


def _route_recursively(
    summaries: DataFrame, last_segment: int, fan_in: int
) -> DataFrame:
    """Route each group of segments between its boundary states, found by recursively routing groups as segments."""
    grouped = summaries.withColumn("group", expr(f"segment div {fan_in}"))
    group_keys = ["conversation", "group"]
    if last_segment < fan_in:
        with_boundaries = grouped.withColumns(
            {name: lit(value) for name, value in _DEFAULT_ROUTE.items()}
        )
    else:
        grouped = write_and_read(grouped)
        groups = grouped.groupBy(*group_keys).applyInArrow(
            _summarise_group, from_arrow_schema(_SUMMARY_SCHEMA)
        )
        routes = _route_recursively(groups, last_segment // fan_in, fan_in)
        with_boundaries = grouped.join(
            routes.withColumnRenamed("segment", "group"), group_keys
        )
    return with_boundaries.groupBy(*group_keys).applyInArrow(
        _find_cheapest_route, from_arrow_schema(_ROUTE_SCHEMA)
    )


def _compute_segment_paths(
    costs: EditCosts, segments: pa.Array, is_last_flags: pa.Array
) -> pa.Array:
    """Return each segment's minimum-cost path per reachable (entry, exit) state pair, sorted by audit string."""

    def compute_paths(tokens: str, is_last: bool) -> list[tuple]:
        rows = _decode_tokens(tokens)
        paths = sorted(
            (repair.audit, entry, exit_state, repair.cost)
            for entry in STATES
            for exit_state, repair in find_cheapest_repairs(
                rows, costs, entry, is_last
            ).items()
        )
        return [
            (*path, len(audit), len(audit) - audit.count("D")) for audit, *path in paths
        ]

    return pa.array(
        map(compute_paths, segments.to_pylist(), is_last_flags.to_pylist()),
        pa.list_(_SEGMENT_PATH_TYPE),
    )


def _summarise_group(summaries: pa.Table) -> pa.Table:
    paths = reduce(
        _compose_paths, summaries.sort_by("segment")["crossings"].to_pylist()
    )
    return pa.table(
        [summaries["conversation"][:1], summaries["group"][:1], [paths]],
        _SUMMARY_SCHEMA,
    )


def _compose_paths(ways: list[dict], later_ways: list[dict]) -> list[dict]:
    """Return the minimum-cost paths across two adjacent segment ranges, preserving audit string order."""
    best = {}
    for first, second in product(ways, later_ways):
        if first["exit"] == second["entry"]:
            state_pair = first["entry"], second["exit"]
            totals = {
                name: first[name] + second[name] for name in ("cost", "steps", "kept")
            }
            if state_pair not in best or totals["cost"] < best[state_pair]["cost"]:
                best.pop(state_pair, None)
                best[state_pair] = {
                    "entry": first["entry"],
                    "exit": second["exit"],
                    **totals,
                }
    return list(best.values())


def _find_cheapest_route(summaries: pa.Table) -> pa.Table:
    """Compute each state's remaining cost in a backward pass, then follow the first optimal path in each segment."""
    summaries = summaries.sort_by("segment")
    start, end, steps_before, kept_before = (
        summaries[name][0].as_py() for name in _DEFAULT_ROUTE
    )
    remaining_cost, best_transitions = {end: 0}, []
    for segment in reversed(range(len(summaries))):
        best = {}
        for path in summaries["crossings"][segment].as_py():
            if path["exit"] in remaining_cost:
                path["cost"] += remaining_cost[path["exit"]]
                best[path["entry"]] = min(
                    best.get(path["entry"], path), path, key=itemgetter("cost")
                )
        remaining_cost = {entry: path["cost"] for entry, path in best.items()}
        best_transitions.append(
            {
                entry: (path["exit"], path["steps"], path["kept"])
                for entry, path in best.items()
            }
        )

    route, entry = [], start
    for transitions in reversed(best_transitions):
        exit_state, num_steps, num_kept = transitions[entry]
        route.append((entry, exit_state, steps_before, kept_before))
        entry, steps_before, kept_before = (
            exit_state,
            steps_before + num_steps,
            kept_before + num_kept,
        )
    return pa.table(
        [summaries["conversation"], summaries["segment"], *zip(*route)], _ROUTE_SCHEMA
    )


def _build_edit_scripts(
    costs: EditCosts, segments: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    """Build each segment's edit script. Insertions are attached to the next row, or to the last row if none follows."""

    @cache
    def build_script(tokens: str, entry: str, exit_state: str) -> list[tuple]:
        rows = _decode_tokens(tokens)
        repair = find_cheapest_repairs(rows, costs, entry, exit_state == END)[
            exit_state
        ]
        steps, row_idx, num_kept = [], 0, 0
        for edit, initial in zip(repair.audit, repair.initials):
            fault = None if edit == "I" else rows[row_idx][1]
            steps.append(
                (
                    min(row_idx, len(rows) - 1),
                    num_kept,
                    edit,
                    SPEAKERS.get(initial),
                    fault,
                    costs.of(edit, fault),
                )
            )
            row_idx = row_idx + (edit != "I")
            num_kept = num_kept + (edit != "D")
        return steps

    return pa.array(
        map(
            build_script, *(column.to_pylist() for column in (segments, entries, exits))
        ),
        pa.list_(_STEP_TYPE),
    )


def _attach_rows(steps: DataFrame, rows: DataFrame, has_hot: bool) -> DataFrame:
    """Attach each step's input ``row`` by sorting it just before the step in a union and forward-filling it.

    Partition by conversation for downstream operations, unless one is a hot key that is too large for a single task.
    """
    combined = rows.select("conv_id", "row_id", "row").unionByName(
        steps, allowMissingColumns=True
    )
    partitioned = combined.repartition("row_id" if has_hot else "conv_id")
    window = (
        Window.partitionBy("conv_id", "row_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn("row", F.first("row").over(window)).where(
        isnotnull("step")
    )


def _apply_edits(steps: DataFrame) -> DataFrame:
    is_input_row = col("edit") != "I"
    is_valid_transition = coalesce(
        concat("initial", "next.initial").isin(*_VALID_TRANSITIONS), lit(True)
    )
    output_columns = {
        "conv_id": col("conv_id"),
        "role": when(col("edit").isin("R", "I"), col("speaker")).otherwise(
            col("row.role")
        ),
        "text": when(is_input_row, col("row.text")).otherwise(""),
        "old_role": when(is_input_row, col("row.role")),
        "illegal": is_input_row & ~is_valid_transition,
        "gaps": greatest(
            when(is_input_row, col("next.turn") - col("turn") - 1), lit(0)
        ),
    }
    edited = steps.withColumns(
        {**output_columns, "row": when(is_input_row, col("row"))}
    )
    return unpack_row(
        edited, ["step", "position", "edit", "cost", "fault", *output_columns]
    )


def _summarise_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_partial_aggregates() -> Iterator[tuple]:
        """Yield each conversation's totals within a batch, with its edits and lines as contiguous buffers."""
        for batch in batches:
            runs = pc.run_end_encode(batch["conversation"])
            ends = runs.run_ends.to_pylist()
            starts = [0, *ends[:-1]]
            keys = zip(
                runs.values.to_pylist(), batch["conv_id"].take(starts).to_pylist()
            )
            metrics = np.column_stack(
                [batch[name].cast(pa.int64()) for name in _TOTAL_COLUMNS]
            )
            buffers = unpack_string_array(batch["edit"]), unpack_string_array(
                batch["line"]
            )
            for key, totals, start, end in zip(
                keys, np.add.reduceat(metrics, starts), starts, ends
            ):
                yield *key, totals, *(
                    data[offsets[start] : offsets[end]].data
                    for data, offsets in buffers
                )

    def iter_summaries() -> Iterator[tuple]:
        for _, partials in groupby(iter_partial_aggregates(), itemgetter(0)):
            totals = 0
            audit = bytearray()
            digest = hashlib.sha256()
            for _, conv_id, subtotals, edits, lines in partials:
                totals = totals + subtotals
                audit += edits
                digest.update(lines)
            yield conv_id, *totals.tolist(), audit.decode(), digest.hexdigest()

    for summary_rows in batched(iter_summaries(), _SUMMARY_BATCH_SIZE):
        yield pa.record_batch(list(zip(*summary_rows)), schema)
