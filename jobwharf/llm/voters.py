"""Toxicity labeling functions (LFs) and extraction of vote and term features from text.

A term is either a lowercase word or a stem such as ``idiot+``, which matches any longer word with that prefix.
Words and stems are separate features because abusive words often start with a harmless one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobwharf.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)

STEM_LENGTHS = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires if a text contains one of its ``terms`` or matches its RE2 ``pattern``, and otherwise abstains.

    ``trust`` is the prior probability that a matching text is toxic; 0 makes it a vote for non-toxic. The label
    model replaces this prior with an estimate from the corpus. The LF also fires if the optional ``tally``
    predicate is true, given the text's count of distinct terms from all abusive lexicons and its length in bytes.
    """

    name: str
    trust: float
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    tally: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None

    def __post_init__(self) -> None:
        if any(
            term.endswith("+") and len(term) - 1 not in STEM_LENGTHS
            for term in self.terms
        ):
            raise ValueError(
                f"the stems of {self.name} must have one of the lengths {STEM_LENGTHS}"
            )


def _build_lexicon(name: str, prior: float, terms: str) -> LabelingFunction:
    """Build an LF from whitespace-separated terms. ``idiot*`` expands to both the word and its stem."""
    return LabelingFunction(
        name, prior, tuple(re.sub(r"(\S+)\*", r"\1 \1+", terms).split())
    )


# Seed LFs for common abusive words and phrases. Corpus-specific LFs are induced from labeled documents.
DEFAULT_LABELING_FUNCTIONS = (
    _build_lexicon(
        "insults",
        0.85,
        "idiot* moron* imbecile* cretin* dimwit* halfwit* jackass* dumbass* scumbag* loser",
    ),
    _build_lexicon(
        "contempt",
        0.6,
        "stupid pathetic worthless disgusting dumb scum trash vermin filth clown jerk",
    ),
    _build_lexicon(
        "profanity",
        0.7,
        "fuck* motherfu* shit shitty bullshit* asshole* bastard* bitch* wanker* dickhead*",
    ),
    _build_lexicon("violence", 0.2, "strangle slaughter exterminate lynch behead"),
    _build_lexicon(
        "german_abuse",
        0.8,
        "arschloc* dummkopf* trottel* vollidio* abschaum scheiß* wichser* mistkerl*",
    ),
    _build_lexicon(
        "french_abuse",
        0.8,
        "connard* connasse* salaud* salope* crétin* abruti* imbécile* enfoiré*",
    ),
    _build_lexicon(
        "spanish_abuse", 0.8, "gilipoll* pendej* cabrón estúpid* imbécil escoria mierda"
    ),
    LabelingFunction(
        "name_calling",
        0.6,
        pattern=r"(?i)\byou(?:'re| are)? (?:such an? |an? )?(?:fool|freak|joke|disgrace|pig)\b",
    ),
    LabelingFunction(
        "threat",
        0.85,
        pattern=r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat) you\b",
    ),
    LabelingFunction(
        "death_wish",
        0.9,
        pattern=r"(?i)\b(?:kill yourself|go die|drop dead|hope you die|deserves? to die)\b",
    ),
    LabelingFunction(
        "dismissal",
        0.55,
        pattern=r"(?i)\b(?:shut up|go to hell|screw you|piss off|nobody likes you)\b",
    ),
    LabelingFunction(
        "masked_abuse",
        0.75,
        pattern=r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|1d[i1][o0]t|m0r[o0]n)",
    ),
    LabelingFunction("shouting", 0.1, pattern=r"(?:[A-Z]{3,}[ ,]+){3}[A-Z]{3,}!"),
    LabelingFunction(
        "repeated_abuse", 0.5, tally=lambda num_terms, num_bytes: num_terms >= 2
    ),
    LabelingFunction(
        "dense_abuse",
        0.3,
        tally=lambda num_terms, num_bytes: num_terms * 1_500 > num_bytes,
    ),
    _build_lexicon(
        "courtesy", 0.0, "please thanks sincerely regards danke merci gracias"
    ),
)


def _extract_token_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tokens' terms, each term's token id, and each occurrence's text index and token id."""
    tokens, offsets = unpack_list_array(pc.ascii_split_whitespace(texts))
    tokens = tokens.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+", " "
    )
    words, word_offsets = unpack_list_array(pc.split_pattern(normalized, " "))
    token_ids = np.repeat(np.arange(len(normalized)), np.diff(word_offsets))
    lengths = pc.utf8_length(words).to_numpy()

    terms = [words.filter(lengths > 0)]
    term_token_ids = [token_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        terms.append(
            pc.utf8_replace_slice(
                words.filter(lengths > length), length, 2**31 - 1, "+"
            )
        )
        term_token_ids.append(token_ids[lengths > length])
    token_text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return (
        pa.concat_arrays(terms),
        np.concatenate(term_token_ids),
        token_text_idx,
        tokens.indices.to_numpy(),
    )


def find_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted, distinct (text, term) index pairs and the vocabulary, which defaults to all terms found."""
    terms, term_token_ids, token_text_idx, token_ids = _extract_token_terms(texts)
    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    vocab_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_token_ids = term_token_ids[vocab_idx >= 0]
    vocab_idx = vocab_idx[vocab_idx >= 0]
    counts = np.bincount(term_token_ids, minlength=token_ids.max(initial=0) + 1)

    matched = np.flatnonzero(counts[token_ids])
    text_idx, token_idx = np.divmod(
        sorted_distinct(token_text_idx[matched] << 32 | token_ids[matched]), 1 << 32
    )
    term_idx = vocab_idx[np.argsort(term_token_ids)][
        concat_ranges(lengths_to_offsets(counts)[token_idx], counts[token_idx])
    ]
    return (
        *np.divmod(
            sorted_distinct(np.repeat(text_idx, counts[token_idx]) << 32 | term_idx),
            1 << 32,
        ),
        vocabulary,
    )


class FeatureExtractor:
    """Extracts binary features from text: one per LF, followed by one per vocabulary term."""

    def __init__(
        self, lfs: Sequence[LabelingFunction], extra_terms: Sequence[str] = ()
    ) -> None:
        self.voters = tuple(lfs)
        self.terms = sorted({*extra_terms, *(term for lf in lfs for term in lf.terms)})
        self.width = len(self.voters) + len(self.terms)
        self._vocabulary = pa.array(self.terms, pa.string())
        term_masks = (
            pc.is_in(self._vocabulary, pa.array(lf.terms, pa.string())) for lf in lfs
        )
        self._votes_of_term = np.column_stack(
            [mask.to_numpy(zero_copy_only=False) for mask in term_masks]
        )
        self._is_abusive = self._votes_of_term[:, [lf.trust >= 0.5 for lf in lfs]].any(
            axis=1
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the binary vote matrix (one row per text) and the (text, feature) indices of nonzero features."""
        text_idx, term_idx, _ = find_terms(texts, self._vocabulary)
        votes = np.zeros((len(texts), len(self.voters)), np.uint8)
        pair_idx, lf = np.nonzero(self._votes_of_term[term_idx])
        votes[text_idx[pair_idx], lf] = 1
        abusive_term_counts = np.bincount(
            text_idx[self._is_abusive[term_idx]], minlength=len(texts)
        )
        for col_idx, lf in enumerate(self.voters):
            if lf.tally:
                votes[:, col_idx] |= lf.tally(
                    abusive_term_counts, pc.binary_length(texts).to_numpy()
                )
            if lf.pattern:
                votes[:, col_idx] |= pc.match_substring_regex(
                    texts, lf.pattern
                ).to_numpy(zero_copy_only=False)
        vote_text_idx, lf = np.nonzero(votes)
        return (
            votes,
            np.concatenate((vote_text_idx, text_idx)),
            np.concatenate((lf, len(self.voters) + term_idx)),
        )


def vote_matrix(features: pa.Array, num_lfs: int) -> np.ndarray:
    """Build a binary vote matrix with one row per list of feature indices."""
    values, offsets = unpack_list_array(features)
    row_idx = np.repeat(np.arange(len(features)), np.diff(offsets))
    feature_idx = values.to_numpy()
    votes = np.zeros((len(features), num_lfs), np.uint8)
    votes[row_idx[feature_idx < num_lfs], feature_idx[feature_idx < num_lfs]] = 1
    return votes


def noisy_or_prior(votes: np.ndarray, lfs: Sequence[LabelingFunction]) -> np.ndarray:
    """Return the prior probability of toxicity: the noisy-OR of the ``trust`` values of the LFs that fired."""
    return 1 - np.prod(1 - votes * [lf.trust for lf in lfs], axis=1)
