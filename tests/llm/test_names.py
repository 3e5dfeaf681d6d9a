"""Tests for person names learned from the corpus. All people, places and addresses are fictional."""

import random

import regex

from jobwharf.llm.names import GIVEN_NAMES, find_people
from jobwharf.llm.surrogates import replace_personal_data
from jobwharf.operators import grouping
from tests.llm.naive_names import find_name_spellings
from tests.llm.support import texts_frame
from tests.support import assert_rows_equal, frame, records

LONG_NAME = "Wolfe" + "schlegel" * 10
# Braces mark the spans that must be replaced. All other text must remain unchanged.
ANNOTATED_TEXTS = [
    "{Kevin} {Smith} met {Aisha} {Khan} and {Wei} {Zhang}.",
    "{John} van der {Berg} and {Mary} de {Souza}",
    "{Anna} {Kowalska}, also {KOWALSKA}, {ANNA}.",
    "Mrs. {Aisha} {Khan} and Mr. {Kevin} {Khan}.",
    "Mr. {Արամ} {Պետրոսյան}",
    "Dr. {Smith} The results are in. The end.",
    "Dr. {Smith} Results are in. Results, the results, all results.",
    "More results: see {wei.zhang@mail.test}",
    "Filed under {SOUZA}, {MARY}. Later {Zhang} left for New Harbour.",
    "Mr. {Brown} and {Emma} {Baker} like brown bread from the baker.",
    "A brown loaf for the baker.",
    f"Ask Prof. Dr. {{{LONG_NAME}}} or Dr. {{Ⰰⰱⰲⰳⰴⰵ}}.",
]


def collect_replaced_texts(spark, texts):
    rows = records(replace_personal_data(texts_frame(spark, texts), "made-up key"))
    return sorted(rows, key=lambda row: row["doc_id"])


def extract_surrogates(row):
    return [
        row["text"][span["start"] : span["start"] + span["length"]]
        for span in row["surrogates"]
    ]


def test_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [*ANNOTATED_TEXTS, "filler " * 100_000 + "{Kevin} {Smith} nodded. " * 3_000]
    replacements = {}
    for text, row in zip(
        texts,
        collect_replaced_texts(spark, [regex.sub("[{}]", "", text) for text in texts]),
    ):
        assert row["text"] == regex.sub(r"\{.*?\}", "{}", text).format(
            *extract_surrogates(row)
        )
        for mention, surrogate in zip(
            regex.findall(r"\{(.*?)\}", text), extract_surrogates(row), strict=True
        ):
            assert (
                replacements.setdefault(mention.lower(), surrogate.lower())
                == surrogate.lower()
                != mention.lower()
            )
            assert (surrogate.isupper(), surrogate.istitle()) == (
                mention.isupper(),
                mention.istitle(),
            )

    assert len(set(replacements.values())) == len(replacements)
    assert replacements["aisha"].title() in GIVEN_NAMES["latin", "female"]
    assert replacements["kevin"].title() in GIVEN_NAMES["latin", "male"]
    assert regex.fullmatch(
        r"\p{Armenian}+իկ \p{Armenian}+յան",
        f"{replacements['արամ']} {replacements['պետրոսյան']}",
    )
    assert regex.fullmatch(r"\p{Glagolitic}+", replacements["ⰰⰱⰲⰳⰴⰵ"])


def make_random_names(rng, count):
    syllables = [consonant + vowel for consonant in "bdgklmnrstvz" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=4)).title() for _ in range(count)]


def test_generates_female_surrogates_when_name_list_is_exhausted(spark):
    female_names = make_random_names(random.Random(1), 100)
    [row] = collect_replaced_texts(
        spark, [" ".join(f"Mrs. {name} Okafor came." for name in female_names)]
    )
    surrogates = set(extract_surrogates(row)[0::2])
    assert len(surrogates - set(female_names)) == len(female_names)
    assert all(
        name in GIVEN_NAMES["latin", "female"] or name.endswith("ina")
        for name in surrogates
    )


def make_labelled_corpus():
    """Generate (text, person names) pairs. Only half of the people appear with a title or an email address."""
    rng = random.Random(2)
    given_names = make_random_names(rng, 80)
    surnames = make_random_names(rng, 120)
    places = make_random_names(rng, 40)
    people = [(rng.choice(given_names), rng.choice(surnames)) for _ in range(300)]
    words = "garden river walks green slowly over stone bread morning paper north lake".split()

    def make_sentence():
        place = rng.choice(
            [
                rng.choice(places),
                f"Lake {rng.choice(places)}",
                " ".join(rng.sample(places, 2)),
            ]
        )
        return f"{' '.join(rng.choices(words, k=6)).capitalize()} near {place}."

    introductions = [
        "Mr. {0} {1} came.",
        "Dr. {1} came.",
        "Mail {2}.{3}@mail.test today.",
    ]
    mentions = [
        "{0} {1} spoke.",
        "We met {0} van {1} there.",
        "By {4}, {5}.",
        "Slowly {1} left.",
        "{0} {1}, {0} said.",
    ]
    corpus = []
    for i, (given, surname) in enumerate(people):
        for template in [
            *rng.sample(introductions, i % 2),
            mentions[0],
            rng.choice(mentions[1:]),
        ]:
            line = template.format(
                given,
                surname,
                given.lower(),
                surname.lower(),
                surname.upper(),
                given.upper(),
            )
            names = {given, surname, given.upper(), surname.upper()} & set(
                regex.findall(r"\w+", line)
            )
            corpus.append((f"{make_sentence()} {line} {make_sentence()}", names))
    return corpus + [(make_sentence(), set()) for _ in range(300)]


def test_find_people_matches_python_reference_and_ignores_places(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", 0)
    texts, labels = zip(*make_labelled_corpus())
    detected = {
        (doc_id, spelling)
        for doc_id, spellings in enumerate(find_name_spellings(texts))
        for spelling in spellings
    }
    assert_rows_equal(
        find_people(
            frame(spark, "digest bigint, text string", enumerate(texts))
        ).mentions,
        detected,
    )

    expected = {
        (doc_id, spelling)
        for doc_id, spellings in enumerate(labels)
        for spelling in spellings
    }
    assert len(detected & expected) >= 0.95 * len(expected) and len(
        detected - expected
    ) <= 0.01 * len(detected)
