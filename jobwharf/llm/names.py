"""Learn person names from a corpus and find their mentions, using only Spark SQL.

Candidates are extracted as sequences of capitalised words. A word is a seed name part if it is a listed given name,
follows a title, or matches an email local part when combined with its neighbour. The seeds are then iteratively
expanded to adjacent words. Words that are mostly lower case qualify only directly after a title or a given name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    btrim,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    stack,
    struct,
    upper,
    when,
    zeroifnull,
)

from jobwharf.llm.entities import WORD_END, WORD_START, extract_mailboxes
from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.storage import write_and_read

# Given names keyed by Unicode script and gender ('female' or 'male').
GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names, excluding those that are also ordinary words.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah "
        "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia Patricia "
        "Priya Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Anthony Antonio Carlos Charles Daniel David Edward François George Hans Henry Jacques James "
        "Javier John Joseph José Juan Klaus Luis Matthew Michael Miguel Mohammed Oliver Paul Peter Pierre Rahul "
        "Richard Robert Stefan Steven Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(),
    "male": "Mr Herr Monsieur Señor господин κύριος".split(),
    None: "Dr Prof".split(),
}
# Particles that can occur within a name. These are left unchanged.
PARTICLES = (
    "al bin da de del della den der di dos du el ibn la le ten ter van von".split()
)
# Stop words that often start a sentence. Listed explicitly because a small corpus may lack their lower-case forms.
SENTENCE_STARTERS = (
    "about after again all also although and are as ask at because before both but by call contact dear each every "
    "finally for from had has have hello her here hi his how however if in is it its later meanwhile meet my next no "
    "not now of on once or our please see she since some soon tell thank thanks that the their then there these they "
    "this those today tomorrow until was we were what when where which while who why with write yes yesterday you your"
).split()

# Maximum number of iterations that expand known name parts to adjacent words.
EXPANSION_STEPS = 3
# Minimum fraction of a learned part's occurrences that must be within names for it to count as a standalone name.
MIN_STANDALONE_RATIO = 0.2

_TITLE = rf"(?:{'|'.join(title for titles in TITLES.values() for title in titles)})\.? (?=\p{{Lu}})"
_CAPITALISED = r"\p{Lu}[\p{Ll}\p{Lu}\p{M}]++"
_WORD = rf"(?:\p{{Lu}}['’])?{_CAPITALISED}(?:-{_CAPITALISED})*+"
_NAME_PART = rf"(?=\p{{Lu}})(?!{_TITLE}|(?i:{'|'.join(SENTENCE_STARTERS)}){WORD_END}){_WORD}{WORD_END}"
_NAME_SEPARATOR = rf",? (?:(?:{'|'.join(PARTICLES)})[ -]|\p{{Lu}}\. )*+"
_NAME_SEQUENCE = rf"(?=[^ a-z]){WORD_START}(?:{_TITLE})*+{_NAME_PART}(?:{_NAME_SEPARATOR}{_NAME_PART})*+"
_HAS_NAME_CONTEXT = "title is not null or next_word is not null"
_PUNCTUATION = "\"'()[]*,.:;!?¿¡«»“”‘’"


class People(NamedTuple):
    """Name parts and mentions found in a corpus.

    ``parts`` contains each lower-cased name ``word``, with a ``gender`` for given names where titles indicate one.
    ``mentions`` contains one row per text ``digest`` and ``spelling`` of a word used as a person name in that text.
    """

    parts: DataFrame
    mentions: DataFrame


def find_people(texts: DataFrame, given_names: GivenNames = GIVEN_NAMES) -> People:
    """Find person names across all rows of ``texts`` (``digest``, ``text``). Caseless scripts are not searched."""
    sequences = explode(
        array_distinct(regexp_extract_all("text", lit(_NAME_SEQUENCE), 0))
    ).alias("run")
    occurrences = write_and_read(
        _extract_word_occurrences(texts.select("digest", sequences))
    )
    contexts = occurrences.groupBy(
        "word", "title", when(~col("is_inverted"), col("next_word")).alias("next_word")
    )
    contexts = write_and_read(contexts.count())
    word_stats = write_and_read(
        _compute_word_stats(
            contexts,
            texts,
            [name.lower() for names in given_names.values() for name in names],
        )
    )
    bigrams = write_and_read(
        _join_pair_attributes(
            contexts.filter(_HAS_NAME_CONTEXT), word_stats, contexts.columns
        )
    )

    parts = _merge_parts(_find_seed_parts(bigrams, texts), word_stats)
    for step in range(EXPANSION_STEPS):
        neighbours = _find_adjacent_parts(
            bigrams, parts, with_given=step < EXPANSION_STEPS - 1
        )
        previous_parts = parts
        parts = _merge_parts(
            parts.select(*neighbours.columns).union(neighbours), word_stats
        )
        if parts.exceptAll(previous_parts).isEmpty():
            break
    parts = write_and_read(_with_usage_stats(parts, contexts))
    return People(parts, write_and_read(_mentions(occurrences, parts)))


def _extract_word_occurrences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per word, with the immediately preceding ``title`` and next word, if any.

    ``is_inverted`` flags word pairs separated by a comma, as in 'Kowalska, Anna'.
    """
    title = nullif(regexp_extract("run", f"^(?:{_TITLE})*+", 0), lit(""))
    tokens = regexp_extract_all(
        regexp_replace("run", f"^(?:{_TITLE})++", ""), lit(f",|{_WORD}"), 0
    )
    tokenised = sequences.select("digest", title.alias("title"), tokens.alias("piece"))
    lookahead_cols = (
        F.slice("piece", start, size("piece")).alias(name)
        for start, name in ((2, "second"), (3, "third"))
    )
    exploded = tokenised.select(
        "digest", "title", posexplode(arrays_zip("piece", *lookahead_cols))
    ).filter("col.piece != ','")
    is_inverted = col("col.second").eqNullSafe(",")
    next_spelling = when(is_inverted, col("col.third")).otherwise(col("col.second"))
    return exploded.select(
        "digest",
        when(col("pos") == 0, col("title")).alias("title"),
        col("col.piece").alias("spelling"),
        lower("col.piece").alias("word"),
        next_spelling.alias("next_spelling"),
        lower(next_spelling).alias("next_word"),
        is_inverted.alias("is_inverted"),
    )


def _compute_word_stats(
    contexts: DataFrame, texts: DataFrame, listed_names: Sequence[str]
) -> DataFrame:
    """Count capitalised ``uses`` per ``word``. Set ``is_proper`` unless it is unlisted and more often lower case."""
    token_counts = (
        texts.select(explode(array_distinct(split("text", r"\s"))).alias("token"))
        .groupBy("token")
        .count()
    )
    trimmed_counts = token_counts.select(
        btrim("token", lit(_PUNCTUATION)).alias("word"), col("count").alias("plain")
    )
    words = contexts.unionByName(trimmed_counts, allowMissingColumns=True).groupBy(
        "word"
    )
    words = words.agg(
        F.sum("count").alias("uses"), zeroifnull(F.sum("plain")).alias("plain")
    ).filter("uses > 0")
    is_listed = col("word").isin(listed_names)
    is_proper = is_listed | (col("plain") <= col("uses"))
    return words.select(
        "word", "uses", is_listed.alias("is_listed"), is_proper.alias("is_proper")
    )


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join ``attributes`` on ``word`` as the ``own`` struct, then left join on ``next_word`` as ``next``."""
    lookup_rows = attributes.count()
    lookup = attributes.select("word", struct(*attributes.columns))
    matched = salted_lookup_join(
        pairs, lookup.toDF("word", "own"), ["word"], spread_by, lookup_rows=lookup_rows
    )
    return salted_lookup_join(
        matched,
        lookup.toDF("next_word", "next"),
        ["next_word"],
        spread_by,
        "left",
        lookup_rows=lookup_rows,
    )


def _find_seed_parts(bigrams: DataFrame, texts: DataFrame) -> DataFrame:
    """Return seed name parts with an ``is_given`` flag.

    A seed is a listed given name, follows a title, or starts a bigram that matches an email local part.
    """
    word = col("word")
    next_word = col("next_word")
    is_given = (col("own.is_listed") | col("next.is_proper").eqNullSafe(True)).alias(
        "is_given"
    )
    direct_matches = bigrams.filter("own.is_listed or title is not null").select(
        word, is_given
    )

    mailboxes = texts.select(explode(extract_mailboxes(col("text"))).alias("mailbox"))
    normalised_mailboxes = mailboxes.select(
        regexp_replace(lower("mailbox"), r"\+.*|\P{L}", "").alias("letters")
    ).distinct()
    variants = (
        concat(*tokens)
        for tokens in (
            (word, next_word),
            (next_word, word),
            (word.substr(1, 1), next_word),
        )
    )
    candidates = bigrams.filter("own.is_proper and next.is_proper").select(
        word, explode(array(*variants)).alias("form")
    )
    mailbox_matches = candidates.join(
        normalised_mailboxes,
        regexp_replace("form", r"\P{L}", "") == col("letters"),
        "left_semi",
    )
    return direct_matches.union(mailbox_matches.select(word, lit(True)))


def _merge_parts(parts: DataFrame, word_stats: DataFrame) -> DataFrame:
    listed_names = word_stats.filter("is_listed").select("word", "is_listed")
    merged = (
        parts.union(listed_names)
        .groupBy("word")
        .agg(bool_or("is_given").alias("is_given"))
    )
    return write_and_read(merged.join(word_stats, "word"))


def _continues_name(trusts_given: Column | bool = True) -> Column:
    """Return a predicate for whether the ``next`` word continues a name after the ``own`` name part."""
    is_given = col("own.is_given")
    is_proper = col("own.is_proper")
    follows_given_name = isnotnull("next") & is_given & is_proper & trusts_given
    return follows_given_name | (col("next.is_proper") & (is_given | is_proper))


def _find_adjacent_parts(
    bigrams: DataFrame, parts: DataFrame, with_given: bool
) -> DataFrame:
    """Return words that continue a known name.

    If ``with_given``, also infer given names: proper nouns for which at least half the distinct next words are surnames.
    """
    num_parts = parts.count()
    pairs = bigrams.filter(isnotnull("next_word")).select(
        "word", "next_word", "own", "next"
    )
    part_lookup = parts.select("word", struct("is_given", "is_proper").alias("own"))
    matched_pairs = salted_lookup_join(
        pairs.drop("own"),
        part_lookup,
        ["word"],
        spread_by=["next_word"],
        lookup_rows=num_parts,
    )
    continuations = matched_pairs.filter(_continues_name()).select(
        col("next_word").alias("word"), lit(False).alias("is_given")
    )
    if not with_given:
        return continuations
    surnames = parts.filter("is_proper and not is_given").selectExpr(
        "word as next_word", "true as is_surname"
    )
    proper_noun_pairs = (
        pairs.filter("own.is_proper").select("word", "next_word").distinct()
    )
    flagged_pairs = salted_lookup_join(
        proper_noun_pairs,
        surnames,
        ["next_word"],
        spread_by=["word"],
        how="left",
        lookup_rows=num_parts,
    )
    given_name_flags = flagged_pairs.groupBy("word").agg(
        (2 * count("is_surname") >= count("*")).alias("is_given")
    )
    return continuations.union(given_name_flags.filter("is_given"))


def _with_usage_stats(parts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add the ``stands_alone`` flag and infer each given name's ``gender`` by majority vote of its preceding titles."""

    def title_indicator(gender: str) -> Column:
        return (
            col("title")
            .rlike(rf"(?<!\S)(?:{'|'.join(TITLES[gender])})\.? ")
            .cast("int")
        )

    bigrams = _join_pair_attributes(
        contexts.filter(_HAS_NAME_CONTEXT), parts, contexts.columns
    )
    name_starts = bigrams.filter(isnotnull("title") | _continues_name())
    continuations = bigrams.filter(_continues_name())
    gender_score = when(
        _continues_name(),
        (title_indicator("female") - title_indicator("male")) * col("count"),
    ).alias("lean")
    name_counts = name_starts.select("word", "count", gender_score).union(
        continuations.select("next_word", "count", lit(None))
    )
    usage_stats = name_counts.groupBy("word").agg(
        F.sum("count").alias("in_names"), F.sum("lean").alias("lean")
    )
    is_standalone = (
        col("is_proper")
        & ~col("is_listed")
        & (zeroifnull("in_names") >= MIN_STANDALONE_RATIO * col("uses"))
    )
    gender = when(col("lean") > 0, "female").when(col("lean") < 0, "male")
    enriched = parts.join(usage_stats, "word", "left").withColumns(
        {"stands_alone": is_standalone, "gender": gender}
    )
    return enriched.select("word", "is_given", "is_proper", "stands_alone", "gender")


def _mentions(occurrences: DataFrame, parts: DataFrame) -> DataFrame:
    """Return name mentions per text. If a word is a name anywhere in a text, all its capitalised spellings there count."""
    # In all-caps text, capitalisation is not evidence that the word after a given name is part of the name.
    is_forward_name = _continues_name(
        trusts_given=col("next_spelling") != upper("next_spelling")
    )
    is_inverted_name = (
        col("own.is_proper")
        & ~col("own.is_given")
        & col("next.is_given")
        & col("next.is_proper")
    )
    is_name_pair = when(col("is_inverted"), is_inverted_name).otherwise(is_forward_name)
    is_mention = isnotnull("title") | col("own.stands_alone") | is_name_pair
    stacked_spellings = stack(
        lit(2), "spelling", is_mention, "next_spelling", is_name_pair
    ).alias("spelling", "is_named")
    candidates = _join_pair_attributes(occurrences, parts, ["digest"]).select(
        "digest", stacked_spellings
    )
    word_groups = candidates.groupBy("digest", lower("spelling"))
    flagged_words = word_groups.agg(
        bool_or("is_named").alias("is_named"),
        collect_set("spelling").alias("spellings"),
    )
    return flagged_words.filter("is_named").select(
        "digest", explode("spellings").alias("spelling")
    )
