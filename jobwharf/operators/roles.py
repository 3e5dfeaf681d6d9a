"""Group free-text job titles into role families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    overlay,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from jobwharf.functions.slips import (
    MISSING_LETTER_COST,
    SWAP_COST,
    TYPO_TOLERANCE,
    WRONG_LETTER_COST,
    typo_count,
    typo_blocking_keys,
)
from jobwharf.functions.text import is_blank
from jobwharf.functions.titles import (
    WORD_CHARACTERS,
    TitleTerms,
    extract_role_candidates,
)
from jobwharf.operators.graph import resolve_pointer_chains
from jobwharf.operators.grouping import (
    Size,
    first_per_key,
    salted_skew_join,
    salted_lookup_join,
    with_group_aggregates,
)
from jobwharf.storage import write_and_read

# A spelling is only treated as a typo of one that is at least this many times as frequent.
_TYPO_FREQUENCY_RATIO = 4


def group_role_families(
    postings: DataFrame, terms: TitleTerms = TitleTerms()
) -> DataFrame:
    """Group job titles that differ only in seniority, location, work mode, team, word order or spelling.

    Returns one row per non-blank ``job_title`` with its ``postings`` count, its ``family`` (named after the
    most frequent variant of the role), and the family's title and posting counts.
    """
    titles = (
        postings.filter(~is_blank("job_title"))
        .groupBy("job_title")
        .agg(count("*").alias("postings"))
    )
    roles = _with_roles(_with_corrected_words(titles), terms)
    # Remove spaces so that 'front end' matches 'frontend'.
    members = write_and_read(
        _with_corrected_spelling(
            roles.withColumn("spelling", replace("role", lit(" "))), "role"
        )
    )

    variants = members.groupBy("meant", "role").agg(
        F.sum("postings").alias("postings"), count("*").alias("titles")
    )
    families = variants.groupBy("meant").agg(
        min_by("role", struct(-col("postings"), "role")).alias("family"),
        F.sum("titles").alias("family_titles"),
        F.sum("postings").alias("family_postings"),
    )
    return salted_lookup_join(
        members, families, ["meant"], spread_by=["job_title"]
    ).select("job_title", "postings", "family", "family_titles", "family_postings")


def _with_corrected_words(titles: DataFrame) -> DataFrame:
    """Add ``mended``: the lowercased title with each misspelt word corrected."""
    tokens = regexp_extract_all(
        lower("job_title"), lit(f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]"), 0
    )
    titles_with_id = write_and_read(
        titles.withColumn("number", monotonically_increasing_id())
    )
    words = _with_corrected_spelling(
        titles_with_id.select(
            "number", "postings", posexplode(tokens).alias("place", "spelling")
        )
    )
    corrected_title = array_join(
        sort_array(collect_list(struct("place", "meant")))["meant"], ""
    )
    return titles_with_id.join(
        words.groupBy("number").agg(corrected_title.alias("mended")), "number"
    )


def _with_roles(titles: DataFrame, terms: TitleTerms) -> DataFrame:
    """Add ``role``: the longest candidate that is the sole candidate of some title, or else the longest overall.

    For example, 'Manager, Sales' maps to sales manager if that role occurs on its own, and to manager otherwise.
    """
    with_candidates = titles.withColumn(
        "candidates", extract_role_candidates("mended", terms)
    )
    standalone_count = (
        when(size("candidates") == 1, col("postings")).otherwise(0).alias("alone")
    )
    candidates = with_candidates.select(
        "number",
        "job_title",
        "postings",
        standalone_count,
        posexplode("candidates").alias("place", "role"),
    )
    weighted = with_group_aggregates(
        write_and_read(candidates), ["role"], ["number"], uses=(F.sum, "alone")
    )
    priority = struct(
        col("uses") > 0, regexp_count("role", lit(" ")), "uses", -col("place")
    )
    return weighted.groupBy("number", "job_title", "postings").agg(
        max_by("role", priority).alias("role")
    )


def _with_corrected_spelling(df: DataFrame, text_col: str = "spelling") -> DataFrame:
    """Add ``meant``: a much more frequent ``spelling`` within the typo tolerance, or else the row's own.

    ``text_col`` names the column that holds the spelling with its spaces intact.
    """
    df = write_and_read(df)
    top_variant = max_by(text_col, struct("postings", text_col)).alias("wording")
    corrections = _find_spelling_corrections(
        write_and_read(
            df.groupBy("spelling").agg(F.sum("postings").alias("postings"), top_variant)
        )
    )
    corrected = salted_lookup_join(
        df,
        corrections,
        ["spelling"],
        spread_by=["number"],
        how="left",
        lookup_rows=Size.of(corrections),
    )
    return corrected.withColumn("meant", coalesce("meant", "spelling"))


def _find_spelling_corrections(spellings: DataFrame) -> DataFrame:
    """Map each mistyped ``spelling`` to its correction, ``meant``, by fewest edits and then highest frequency."""
    candidates = (
        _find_single_edit_matches(spellings)
        .withColumn("slips", lit(1))
        .unionByName(_find_multi_edit_matches(spellings))
    )
    target = max_by("best.spelling", struct(-col("slips"), "best")).alias("target")
    edges = candidates.groupBy(col("spelling").alias("node")).agg(target)
    # Counts grow at least fourfold per hop, so correction chains are acyclic and cannot exceed this limit.
    return (
        resolve_pointer_chains(edges, [], max_hops=32)
        .select("node", "target")
        .toDF("spelling", "meant")
    )


def _find_single_edit_matches(spellings: DataFrame) -> DataFrame:
    """Find single-edit corrections by matching spellings that are equal after deleting at most one character from each.

    Grouping by deletion variant and keeping only the most frequent spelling in each group avoids a pairwise join.
    """
    variants = spellings.withColumn(
        "cut", explode(sequence(lit(1), length("spelling") + 1))
    )
    variants = variants.select(
        "spelling",
        "postings",
        xxhash64(overlay("spelling", lit(""), "cut", 1)).alias("form"),
    )
    candidates = with_group_aggregates(
        variants, ["form"], ["spelling"], best=(F.max, struct("postings", "spelling"))
    )
    is_within_tolerance = _edit_cost(
        col("spelling"), col("best.spelling")
    ) <= TYPO_TOLERANCE * length("best.spelling")
    is_more_frequent = col("best.postings") >= _TYPO_FREQUENCY_RATIO * col("postings")
    return candidates.filter(is_more_frequent & is_within_tolerance).select(
        "spelling", "best"
    )


def find_typo_candidates(spellings: DataFrame) -> DataFrame:
    """Pair each spelling (``typed``) with every frequent spelling (``meant``) that may be a multi-edit correction.

    Typos do not cross word boundaries, so distinct words are matched first. Each frequent phrase is then joined only
    to spellings with the same word count and a match for its most selective word at the same position.
    """

    def explode_words(df: DataFrame, side: str) -> DataFrame:
        words = split("wording", " ")
        row = struct("postings", "spelling", "wording").alias(side)
        return df.select(
            row,
            size(words).alias("words"),
            posexplode(words).alias("place", f"{side}_word"),
        )

    def build_blocking_keys(words: DataFrame, side: str) -> DataFrame:
        keys = typo_blocking_keys(f"{side}_word", is_typed=side == "typed")
        return write_and_read(
            words.select(f"{side}_word").distinct().withColumn("key", explode(keys))
        )

    frequent = spellings.filter(
        (col("postings") >= _TYPO_FREQUENCY_RATIO)
        & (TYPO_TOLERANCE * length("spelling") >= 2 * SWAP_COST)
    )
    typed_words = explode_words(spellings, "typed")
    target_words = explode_words(frequent, "meant")
    position_keys = ["words", "place"]
    # One typo is at most two Levenshtein edits.
    is_within_tolerance = levenshtein("typed_word", "meant_word") <= 2 * floor(
        TYPO_TOLERANCE * length("meant_word")
    )
    word_pairs = (
        _skew_join(
            build_blocking_keys(typed_words, "typed"),
            build_blocking_keys(target_words, "meant"),
            ["key"],
        )
        .drop("key")
        .distinct()
        .filter(is_within_tolerance)
    )
    position_matches = write_and_read(
        _skew_join(
            word_pairs,
            write_and_read(typed_words.groupBy(*position_keys, "typed_word").count()),
            ["typed_word"],
        )
    )

    match_counts = position_matches.groupBy(*position_keys, "meant_word").agg(
        F.sum("count").alias("reach")
    )
    most_selective = first_per_key(
        _skew_join(target_words, match_counts, [*position_keys, "meant_word"]),
        ["meant"],
        ["reach", "place"],
    )
    probes = write_and_read(
        _skew_join(
            most_selective, position_matches, [*position_keys, "meant_word"]
        ).select(*position_keys, "typed_word", "meant")
    )
    return _skew_join(typed_words, probes, [*position_keys, "typed_word"]).select(
        "typed", "meant"
    )


def _skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return salted_skew_join(
        left, right, keys, left.columns, right.columns, right_rows=Size.of(right)
    )


def _find_multi_edit_matches(spellings: DataFrame) -> DataFrame:
    """Find all much more frequent spellings (``best``) within the tolerance, with their edit counts (``slips``)."""
    pairs = find_typo_candidates(spellings).filter(
        col("meant.postings") >= _TYPO_FREQUENCY_RATIO * col("typed.postings")
    )
    target = struct("meant.postings", "meant.spelling")
    edit_count = typo_count("typed.wording", "meant.wording")
    scored = pairs.select(
        "typed.spelling",
        "typed.postings",
        target.alias("best"),
        edit_count.alias("slips"),
    )
    # The same combination of typos rarely repeats, so a recurring spelling must be rarer for each additional edit.
    is_rare = (
        col("best.postings") / F.pow(lit(_TYPO_FREQUENCY_RATIO), "slips")
        >= col("postings") - 1
    )
    return scored.filter((col("slips") > 1) & is_rare).select(
        "spelling", "best", "slips"
    )


def _edit_cost(typed: Column, target: Column) -> Column:
    return (
        when(length(typed) != length(target), MISSING_LETTER_COST)
        .when(sort_array(split(typed, "")) == sort_array(split(target, "")), SWAP_COST)
        .otherwise(WRONG_LETTER_COST)
    )
