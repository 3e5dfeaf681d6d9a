"""Tests for conversation repair against a brute-force alignment, using synthetic chat turns."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from jobwharf.llm import queries
from jobwharf.llm.conversations import (
    repair_conversations,
    get_repaired_turns,
    summarise_repairs,
)
from jobwharf.llm.role_grammar import END, EditCosts, find_cheapest_repairs
from tests.llm import naive_repair
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_rows_equal, frame, records, read_stored_records

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_random_conversations(count):
    rng = random.Random(1)
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "admin", "User", "", None]
    )
    texts = [
        None,
        "",
        " \n",
        "\xa0",
        "Same.",
        "Cut o",
        *(f"Text {number}{end}" for number in range(9) for end in ".?"),
    ]
    texts += ["Sure! \t\n", "Ещё 😀"]
    return {
        conv_id: [
            (rng.choice([None, *range(-2, 14)]), rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(1, 11))
        ]
        for conv_id in (None, *range(count))
    }


def test_parser_finds_min_cost_and_audit_for_all_short_conversations():
    turn_templates = [
        *product(("system", "user", "assistant", "tool"), ("{}.", "{}")),
        ("user", ""),
    ]
    for length in range(5):
        for templates in product(turn_templates, repeat=length):
            rows = [
                (turn, role, text.format(turn))
                for turn, (role, text) in enumerate(templates)
            ]
            tokens = [
                (row[1][0], fault)
                for row, fault in zip(rows, naive_repair.find_faults(rows))
            ]
            assert (
                find_cheapest_repairs(tokens, EditCosts())[END][:2]
                == naive_repair.repair_conversation(rows)[0][5:7]
            ), templates


@pytest.mark.parametrize(
    ("segment_rows", "fan_in"), [(1, 2), (1, 1_000), (2, 3), (3, 1_000), (5_000, 1_000)]
)
def test_repairs_are_optimal_for_any_segment_size_and_fan_in(
    spark, segment_rows, fan_in
):
    conversations = make_random_conversations(300)
    turns = frame(
        spark,
        TURN_SCHEMA,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    steps = repair_conversations(turns, segment_rows=segment_rows, fan_in=fan_in)

    expected = {
        conv_id: naive_repair.repair_conversation(rows)
        for conv_id, rows in conversations.items()
    }
    assert_rows_equal(
        summarise_repairs(steps),
        [(conv_id, *summary) for conv_id, (summary, _) in expected.items()],
    )
    expected_turns = [
        (conv_id, turn, *row)
        for conv_id, (_, rows) in expected.items()
        for turn, row in enumerate(rows)
    ]
    assert_rows_equal(get_repaired_turns(steps), expected_turns)


def test_repair_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi?"),
        (1, "user", "Hi?"),
        (2, "tool", "Hi."),
        (5, "user", "So?"),
    ]
    turns = add_conflicting_columns(
        frame(spark, TURN_SCHEMA, [(7, *row) for row in rows]),
        "row place conversation Cost initial",
    )
    steps = repair_conversations(turns)
    assert_rows_equal(
        steps.select(
            "conv_id",
            "step",
            "position",
            "edit",
            "cost",
            "fault",
            "turn",
            "old_role",
            "role",
            "place",
        ),
        [
            (7, 0, 0, "K", 0, None, 0, "system", "system", "mine"),
            (7, 1, 1, "K", 0, None, 1, "user", "user", "mine"),
            (7, 2, None, "D", 4, "duplicate", 1, "user", "user", "mine"),
            (7, 3, 2, "R", 3, None, 2, "tool", "assistant", "mine"),
            (7, 4, 3, "K", 0, None, 5, "user", "user", "mine"),
            (7, 5, 4, "I", 3, None, None, None, "assistant", None),
        ],
    )
    assert_rows_equal(
        summarise_repairs(steps).drop("repaired_sha256"),
        [(7, 2, 0, 1, 0, 3, 10, "KKDRKI")],
    )


def test_costs_determine_edits_and_invalid_arguments_raise(spark):
    turns = frame(spark, TURN_SCHEMA, [(1, 0, "user", "One."), (1, 1, "user", "Two.")])
    for costs, audit in (
        (EditCosts(), "KR"),
        (EditCosts(insert=1), "KIKI"),
        (EditCosts(delete=1), "DD"),
    ):
        assert_rows_equal(
            summarise_repairs(repair_conversations(turns, costs)).select("audit"),
            [(audit,)],
        )
    with pytest.raises(ValueError):
        repair_conversations(turns, EditCosts(insert=0))
    with pytest.raises(ValueError):
        repair_conversations(turns, fan_in=1)


def test_repair_handles_edge_case_texts_and_empty_input(spark):
    rows = [
        (turn, ("user", "assistant")[turn % 2], text and f"{text}.")
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns = frame(spark, TURN_SCHEMA, [(1, *row) for row in rows])
    assert_rows_equal(
        summarise_repairs(repair_conversations(turns)),
        [(1, *naive_repair.repair_conversation(rows)[0])],
    )
    assert_rows_equal(summarise_repairs(repair_conversations(turns.limit(0))), [])


def test_distributed_repair_of_large_conversation_matches_single_parse(
    spark, unmerged_partitions
):
    rng = random.Random(2)
    roles = [rng.choice(["user", "assistant"] * 5 + ["system"]) for _ in range(9_000)]
    rows = [
        (1, turn, *((role, f"{turn}.") if turn % 3 else ("user", "Again.")))
        for turn, role in enumerate(roles)
    ]
    steps = repair_conversations(
        frame(spark, TURN_SCHEMA, [*rows, (2, 0, "user", "Alone.")]), segment_rows=500
    )

    tokens = [
        (role[0], "duplicate" if turn and text == "Again." else None)
        for _, turn, role, text in rows
    ]
    expected_repair = find_cheapest_repairs(tokens, EditCosts())[END]
    actual_steps = records(
        steps.filter("conv_id = 1").withColumn("task", spark_partition_id())
    )
    actual_steps.sort(key=lambda row: row["step"])
    assert (
        sum(row["cost"] for row in actual_steps),
        "".join(row["edit"] for row in actual_steps),
    ) == expected_repair[:2]
    repaired_turns = [row for row in actual_steps if row["edit"] != "D"]
    assert [row["position"] for row in repaired_turns] == list(
        range(len(repaired_turns))
    )
    assert re.fullmatch("s?(ua)+", "".join(row["role"][0] for row in repaired_turns))
    assert len({row["task"] for row in actual_steps}) > 2

    digest = hashlib.sha256(
        "\n".join(f"{row['role']}:{row['text']}" for row in repaired_turns).encode()
    ).hexdigest()
    summary = summarise_repairs(steps).filter("conv_id = 1")
    assert_rows_equal(
        summary.drop("conv_id", "illegal"),
        [(0, 0, 2_999, 0, *expected_repair[:2], digest)],
    )


def test_summaries_span_arrow_batches_without_extra_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    conversations = {
        conv_id and f"chat {conv_id}": rows
        for conv_id, rows in make_random_conversations(40).items()
    }
    conversations[""] = conversations.pop(0)
    turns = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    steps = repair_conversations(
        frame(session, "conv_id string, turn int, role string, text string", turns)
    )
    summaries = summarise_repairs(steps)

    plans = (
        df._jdf.queryExecution().executedPlan().toString() for df in (steps, summaries)
    )
    assert [plan.count("Exchange hashpartitioning(conv_id") for plan in plans] == [1, 1]
    assert_rows_equal(
        summaries,
        [
            (conv_id, *naive_repair.repair_conversation(rows)[0])
            for conv_id, rows in conversations.items()
        ],
    )


def test_sample_conversation_repairs_match_reference(spark, corpus_dir):
    conversations = {}
    for row in read_stored_records(corpus_dir, "conversations"):
        conversations.setdefault(row["conv_id"], []).append(
            (row["turn"], row["role"], row["text"])
        )
    repaired = {
        conv_id: naive_repair.repair_conversation(rows)[1]
        for conv_id, rows in conversations.items()
    }
    expected = [
        (conv_id, turn, *row)
        for conv_id, rows in repaired.items()
        for turn, row in enumerate(rows)
    ]
    assert_rows_equal(queries.repaired_conversations(spark, corpus_dir), expected)
