"""End-to-end tests for the corpus pipeline. All abusive text and personal data are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from jobwharf.llm.queries import read_corpus_table
from jobwharf.storage import write_and_read
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, frame, records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BASE_TEXT = " ".join(f"word{i}" for i in range(300))
INJECTED_DOCS = {
    -1: BASE_TEXT,
    5_001: BASE_TEXT.upper(),
    5_002: BASE_TEXT.replace("word150", "changed"),
    5_003: "What a pathetic idiot, a stupid moron.",
    5_004: "Write to Maria Okafor at m.okafor@mail.test today.",
    5_005: None,
    5_006: "",
}


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    injected_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in INJECTED_DOCS.items()],
    )
    docs = read_corpus_table(spark, corpus_dir, "documents").union(injected_df)
    docs = add_conflicting_columns(docs, "score surrogates copies row")
    results = {"input": records(docs)}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = write_and_read(stage(spark, docs, corpus_dir))
        results[name] = records(docs)
    return results


def get_injected_rows(rows):
    return {row["doc_id"]: row for row in rows if row["doc_id"] in INJECTED_DOCS}


def test_intermediate_stages_preserve_input_columns(outputs):
    for name in ("toxicity", "near_duplicates", "pii", "mixing"):
        assert list(outputs[name][0]) == list(outputs["input"][0])
        assert {
            row[column]
            for row in outputs[name]
            for column in ("score", "surrogates", "copies", "row")
        } == {"mine"}


def test_removes_toxic_documents_and_near_duplicates(outputs):
    assert INJECTED_DOCS.keys() - get_injected_rows(outputs["toxicity"]).keys() == {
        5_003
    }
    assert len(outputs["toxicity"]) > 0.85 * len(outputs["input"])
    assert get_injected_rows(outputs["near_duplicates"]).keys() == {
        -1,
        5_004,
        5_005,
        5_006,
    }


def test_replaces_pii_and_recomputes_n_chars(outputs):
    rows = get_injected_rows(outputs["pii"])
    assert (
        len(outputs["pii"]) == len(outputs["near_duplicates"])
        and rows[-1]["text"] == BASE_TEXT
    )
    assert "kafor" not in rows[5_004]["text"] and rows[5_004]["n_chars"] == len(
        rows[5_004]["text"]
    )


def test_mixing_resamples_documents_and_every_output_row_is_encoded(outputs):
    copies = Counter(row["doc_id"] for row in outputs["mixing"])
    assert {copies[row["doc_id"]] for row in outputs["pii"]} == {0, 1, 2, 3}
    before, after = (
        sum(len((row["text"] or "").split()) for row in outputs[name])
        for name in ("pii", "mixing")
    )
    assert after == pytest.approx(before, rel=0.03)
    assert (
        Counter(row["doc_id"] for row in outputs["sentencepiece"] if row["round_trip"])
        == copies
    )


LONG_TEXT = " ".join(f"w{i}" for i in range(120_000))
EDGE_CASE_TEXTS = {
    1: f"{LONG_TEXT} write to m.okafor@mail.test",
    2: f"{LONG_TEXT} you pathetic idiot, stupid moron",
    3: "a b c d e f g h",
    4: "a b c d e f g h i",
    5: "Call 415-555-0134 today.",
    6: None,
}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.PIPELINE_STAGES])
def test_stage_handles_long_texts_ties_duplicates_and_conflicting_columns(
    spark, corpus_dir, name
):
    input_ids = [*EDGE_CASE_TEXTS, 5, 5]
    edge_case_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(-doc_id, EDGE_CASE_TEXTS[doc_id], None, None, None) for doc_id in input_ids],
    )
    docs = (
        edge_case_df.union(read_corpus_table(spark, corpus_dir, "documents"))
        if name == "toxicity"
        else edge_case_df
    )
    docs = add_conflicting_columns(docs, "ids size count digest")
    docs = docs.select(*docs.columns[::-1])
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, corpus_dir)
    rows = records(result_df.filter("doc_id < 0"))
    output_ids = sorted(-row["doc_id"] for row in rows)

    if name == "sentencepiece":
        assert output_ids == sorted(input_ids) and all(
            row["round_trip"] for row in rows
        )
        return
    assert result_df.columns == docs.columns and {row["digest"] for row in rows} == {
        "mine"
    }
    assert output_ids == {
        "toxicity": [1, 3, 4, 5, 5, 5, 6],
        "near_duplicates": [2, 4, 5, 6],
    }.get(name, sorted(input_ids))
    changed_ids = {
        -row["doc_id"] for row in rows if row["text"] != EDGE_CASE_TEXTS[-row["doc_id"]]
    }
    assert changed_ids == ({1, 5} if name == "pii" else set())
    assert len({row["text"] for row in rows}) == len(set(output_ids))


def test_handles_empty_corpus(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
