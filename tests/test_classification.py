"""Tests for keyword rules, trained classifiers and role family grouping."""

import json
import math
import random

import pytest

from jobwharf.functions.slips import typo_count
from jobwharf.operators import classify, roles
from jobwharf.operators import learning as bayes
from jobwharf.plans import learning
from jobwharf.queries import postings as queries
from jobwharf.queries import postings_sql
from jobwharf.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    frame,
    records,
    read_stored_records,
)


def accuracy(rows):
    test_rows = [row for row in rows if row["split"] == "test"]
    assert len(test_rows) >= 50
    return sum(row["predicted"] == row["label"] for row in test_rows) / len(test_rows)


def test_known_companies_and_keywords_are_configurable(spark):
    cases = [
        ("Acme", "CANVA", "known"),
        ("", "canva", "no_name"),
        (None, "canva", "no_name"),
        (" ", "oslo-1", "keyword"),
        ("Visa", None, "none"),
    ]
    companies = frame(
        spark, "company_name string, company_path string", [case[:2] for case in cases]
    )
    assert_rows_equal(
        classify.classify_by_company(companies, ["canva"], ["oslo"]).drop(
            "is_australian"
        ),
        cases,
    )


def test_large_vocabulary_join_matches_reference_sql(spark, data_dir, monkeypatch):
    monkeypatch.setattr(classify, "INLINE_TERMS", 10)
    assert_matches_sql(
        queries.australian_company(spark, data_dir),
        postings_sql.AUSTRALIAN_COMPANY,
        data_dir,
    )
    assert_matches_sql(
        queries.keyword_hits(spark, data_dir), postings_sql.KEYWORD_HITS, data_dir
    )


def test_region_model(spark, data_dir, tmp_path):
    scored = queries.learned_region(spark, data_dir)
    rows = records(scored)
    assert sorted(row["job_url"] for row in rows) == sorted(
        {
            row["job_url"]
            for row in read_stored_records(data_dir, "raw_postings")
            if row["job_url"]
        }
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert accuracy(rows) >= 0.85

    # Scores must not depend on test-set labels or input partitioning.
    labels = read_stored_records(data_dir, "region_labels")
    altered_rows = [
        (
            {**row, "is_australian": False}
            if row["labelled_at"] >= at("2024-12-01")
            else row
        )
        for row in labels
    ]
    postings = read_table(spark, data_dir, "raw_postings").repartition(5)
    altered_labels = frame(spark, "region_labels", altered_rows)
    rescored = learning.train_region_classifier(
        postings, altered_labels, str(tmp_path / "model"), queries.TEST_FROM
    )
    assert_rows_equal(
        rescored.select("job_url", "score"), scored.select("job_url", "score")
    )


def test_department_model_is_saved_with_its_accuracy(spark, data_dir, tmp_path):
    postings = read_table(spark, data_dir, "raw_postings")
    model_dir = tmp_path / "model"
    predictions = learning.train_department_classifier(
        postings, str(model_dir), queries.TEST_FROM
    )
    rows = records(predictions)
    assert {row["predicted"] for row in rows} <= {
        row["label"] for row in rows if row["split"] == "train"
    }
    assert accuracy(rows) >= 0.8
    assert json.loads((model_dir / "accuracy.json").read_text())[
        "accuracy"
    ] == accuracy(rows)
    assert_rows_equal(
        learning.apply_model(postings, str(model_dir)),
        predictions.drop("split", "label"),
    )


def test_department_model_trains_only_on_rows_before_cutoff(spark, tmp_path):
    train_jobs = [
        ("Pastry Cook", "Bake.", " Kitchen"),
        ("会計", "Close the books.", "FINANCE"),
        (None, "Fix pipes.", "Works"),
    ]
    test_jobs = [
        ("Senior Cook", None, "Finance"),
        ("会計", "", "Audit"),
        ("", "Pipes! " * 5_000, " "),
        (None, None, None),
    ]
    rows = [
        {
            "record_id": index,
            "job_url": str(index),
            "job_title": title,
            "description": description,
            "department": department,
            "landed_at": at("2024-11-30T23:59:59" if index < 9 else "2024-12-01"),
        }
        for index, (title, description, department) in enumerate(
            train_jobs * 3 + test_jobs
        )
    ]
    postings = frame(spark, "raw_postings", rows)
    predictions = learning.train_department_classifier(
        postings, str(tmp_path / "model"), queries.TEST_FROM
    )
    held_out = predictions.filter("job_url in ('9', '10', '11')").select(
        "split", "label", "predicted"
    )
    assert_rows_equal(
        held_out,
        [
            ("test", "finance", "kitchen"),
            ("test", "audit", "finance"),
            ("unlabelled", None, "works"),
        ],
    )
    assert predictions.filter("predicted is null").isEmpty()

    untrained = learning.train_department_classifier(
        postings, str(tmp_path / "untrained"), at("2020-01-01")
    )
    assert_rows_equal(
        untrained.select("predicted", "confidence"), [(None, None)] * len(rows)
    )


def test_department_model_supports_high_cardinality_labels(spark, tmp_path):
    rows = [
        {
            "record_id": index,
            "job_url": str(index),
            "job_title": f"Trade{index % 400} Officer",
            "department": f"d{index % 400}",
            "landed_at": at("2024-06-01" if index < 1_200 else "2025-01-01"),
        }
        for index in range(1_600)
    ]
    predictions = learning.train_department_classifier(
        frame(spark, "raw_postings", rows), str(tmp_path / "m"), queries.TEST_FROM
    )
    assert accuracy(records(predictions)) == 1


@pytest.mark.parametrize(
    ("held_labels", "held_gains"), [(bayes.HELD_LABELS, bayes.HELD_GAINS), (40, 1_500)]
)
def test_classifier_scores_all_labels_regardless_of_per_task_limits(
    spark, monkeypatch, held_labels, held_gains
):
    monkeypatch.setattr(bayes, "HELD_LABELS", held_labels)
    monkeypatch.setattr(bayes, "HELD_GAINS", held_gains)
    rng = random.Random(1)
    features = bayes.TextFeatures(["title"], ["text"])
    words = [f"w{rank}" for rank in range(1, 400) for _ in range(400 // rank)]
    rows = [
        (
            n,
            f"d{rng.randrange(70)}",
            rng.choice(words),
            " ".join(rng.choices(words, k=30)),
        )
        for n in range(300)
    ]
    postings = frame(
        spark,
        "id int, label string, title string, text string",
        [*rows, (-1, None, "new " * 9, "new")],
    )
    model = bayes.TextClassifier.train(postings.filter("id >= 0"), features)

    gains = {tuple(row[:2]): row.gain for row in model.gains.collect()}
    labels = model.labels.collect()
    expected = []
    for posting_id, total_weight, tokens in features.weighted_tokens(
        postings, "id"
    ).collect():
        scores = {}
        for label, prior, baseline in sorted(labels):
            gain = sum(
                gains.get((token, label), 0) * weight for token, weight in tokens
            )
            scores[label] = prior + baseline * total_weight / 2**16 + gain / 2**32
        best_label = max(scores, key=scores.get)
        expected.append(
            (
                posting_id,
                best_label,
                round(
                    1
                    / sum(
                        math.exp(score - scores[best_label])
                        for score in scores.values()
                    ),
                    6,
                ),
            )
        )
    assert_rows_equal(model.classify(postings, "id"), expected)

    in_memory_counts, joined_counts = (
        gains_df.groupBy("token").count().collect()
        for gains_df in bayes.split_gains(model.gains)
    )
    assert sum(label_count for _, label_count in in_memory_counts) <= held_gains
    assert min(label_count for _, label_count in in_memory_counts) > max(
        (label_count for _, label_count in joined_counts), default=0
    )


def test_region_model_handles_zero_or_one_label(spark, tmp_path):
    postings = frame(spark, "raw_postings", [{"record_id": 1, "job_url": "a"}])
    for label, expected in (
        (None, ("a", "unlabelled", None, 0.5, True)),
        (False, ("a", "train", False, 0.0, False)),
    ):
        labels = frame(spark, "region_labels", [("a", label, at("2024-01-01"))])
        assert_rows_equal(
            learning.train_region_classifier(
                postings, labels, str(tmp_path / str(label)), queries.TEST_FROM
            ),
            [expected],
        )


def test_role_families_group_seniority_suffix_and_spelling_variants(spark):
    titles = {
        "Frontend Developer": (20, "frontend developer"),
        "Sr. Front-End Dev II (Hybrid)": (1, "frontend developer"),
        "Frontend Develpoer": (4, "frontend developer"),
        "Frontend Develpoerr": (1, "frontend developer"),
        "C++ Developer": (8, "c++ developer"),
        "C# Developer": (1, "c# developer"),
        "Baker": (8, "baker"),
        "Maker": (1, "maker"),
    }
    rows = [(title,) for title, (count, _) in titles.items() for _ in range(count)] + [
        (None,),
        (" ",),
    ]
    expected = [
        (
            title,
            count,
            family,
            *((4, 26) if family == "frontend developer" else (1, count)),
        )
        for title, (count, family) in titles.items()
    ]
    assert_rows_equal(
        roles.group_role_families(frame(spark, "job_title string", rows)), expected
    )


def test_role_families_handle_multi_segment_and_long_titles(spark):
    long_role = "regional coordinator of refrigerated freight scheduling and harbour customs documentation services"
    families = {
        "Remote - Backend Engineer": "backend engineer",
        "Payments - Senoir Backend Enigneer | Perth": "backend engineer",
        "Senior Backend Engineer": "backend engineer",
        "Remote - Nurse": "nurse",
        "Manager, Engineering": "engineering manager",
        "Engineering Manager": "engineering manager",
        "Manager, Sales": "sales manager",
        "Analyst": "analyst",
        "Anaylst": "analyst",
        "Painter": "painter",
        "Printer": "printer",
        long_role: long_role,
        long_role.replace("and", "ad"): long_role,
    }
    titles = [
        *families,
        *["Analyst", "Painter", "Senior Backend Engineer", long_role] * 20,
    ]
    actual = roles.group_role_families(
        frame(spark, "job_title string", [(title,) for title in titles])
    )
    assert_rows_equal(actual.select("job_title", "family"), families.items())


def test_role_families_scale_typo_tolerance_with_length(spark):
    # The misspellings are synthetic test data.
    common_titles = [
        "Telecommunications Engineer",
        "Technical Product Manager",
        "Environmental Biologist",
        "Receptionist",
    ]
    families = {
        **{title: title.lower() for title in common_titles},
        "Telecommunications Emgineor": "telecommunications engineer",
        "Tolecommumicatiobs Engineer": "telecommunications engineer",
        "Ercpetionits": "receptionist",
        "Ricepteonist": "ricepteonist",
        "Technical Project Manager": "technical project manager",
        "Environmental Geologist": "environmental geologist",
    }
    titles = [*families, *common_titles * 20, *["Environmental Geologist"] * 3]
    actual = roles.group_role_families(
        frame(spark, "job_title string", [(title,) for title in titles])
    )
    assert_rows_equal(actual.select("job_title", "family"), families.items())


def generate_synthetic_roles(spark, count):
    """Generate frequent roles (a random word plus a real one), each with a rare variant of up to four typos."""
    rng, rows = random.Random(count), {}
    for _ in range(count):
        prefix = "".join(
            rng.choice("bdgklmnrst") + rng.choice("aeiou")
            for _ in range(rng.choice([2, 4, 5, 7, 15]))
        )
        role = misspelling = (
            f"{prefix} {rng.choice(['engineer', 'manager', 'cook', 'administrator'])}"
        )
        for position in rng.sample(range(len(role) - 5), rng.randrange(1, 5)):
            first, second = misspelling[position : position + 2]
            typo = rng.choice(
                [
                    second + first,
                    second + first,
                    second,
                    "x" + second,
                    first + "x" + second,
                ]
            )
            misspelling = misspelling[:position] + typo + misspelling[position + 2 :]
        rows |= {
            misspelling.replace(" ", ""): (1, misspelling),
            role.replace(" ", ""): (20, role),
        }
    return frame(
        spark,
        "spelling string, postings bigint, wording string",
        [(key, *row) for key, row in rows.items()],
    )


def test_typo_candidates_have_full_recall_and_scale_subquadratically(spark):
    small_df = generate_synthetic_roles(spark, 200)
    large_df = generate_synthetic_roles(spark, 1_000)
    candidates = roles.find_typo_candidates(small_df).selectExpr(
        "typed.wording as typed", "meant.wording as meant"
    )
    all_pairs = small_df.selectExpr("wording as typed").crossJoin(
        small_df.filter("postings > 1").selectExpr("wording as meant")
    )
    expected_pairs = all_pairs.filter(typo_count("typed", "meant") > 1)
    assert expected_pairs.count() > 50
    assert_rows_equal(expected_pairs.exceptAll(candidates), [])
    assert (
        roles.find_typo_candidates(large_df).count()
        < 10 * candidates.count()
        < 20 * small_df.count()
    )


def test_role_families_cover_every_title_with_few_families(spark, data_dir):
    rows = records(queries.role_families(spark, data_dir))
    titled_postings = [
        row
        for row in read_stored_records(data_dir, "raw_postings")
        if (row["job_title"] or "").strip()
    ]
    family_counts = {row["family"]: row["family_postings"] for row in rows}
    assert (
        sum(row["postings"] for row in rows)
        == sum(family_counts.values())
        == len(titled_postings)
    )
    assert len(family_counts) < len(rows) / 10
