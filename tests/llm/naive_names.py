"""Pure-Python reference implementation of the rules for learning person names."""

from collections import Counter, namedtuple

import regex

from jobwharf.llm.names import (
    MIN_STANDALONE_RATIO,
    GIVEN_NAMES,
    EXPANSION_STEPS,
    SENTENCE_STARTERS,
    PARTICLES,
    TITLES,
)

Sighting = namedtuple("Sighting", "title spelling following is_inverted")

KNOWN_GIVEN_NAMES = {name.lower() for names in GIVEN_NAMES.values() for name in names}
ALL_TITLES = {title for titles in TITLES.values() for title in titles}


def find_name_mentions(text):
    """Return the candidate name mentions in ``text``. Words must be separated by single spaces."""
    spans, span, title = set(), [], ""
    for token in [*text.split(" "), "."]:
        word = token.rstrip(".,")
        is_title = word in ALL_TITLES
        is_name_part = (
            regex.fullmatch(r"\p{Lu}\p{L}+", word)
            and word.lower() not in SENTENCE_STARTERS
            and not is_title
        )
        if span and token in PARTICLES:
            continue
        if is_name_part:
            span.append(token.rstrip("."))
        if span and (not is_name_part or token.endswith(".")):
            spans.add((title, *span[:-1], span[-1].rstrip(",")))
            span, title = [], ""
        if not is_name_part:
            title = title + token if is_title else ""
    return [
        Sighting(
            title if index == 0 else "",
            token.rstrip(","),
            next_token.rstrip(","),
            token.endswith(","),
        )
        for title, *span in spans
        for index, (token, next_token) in enumerate(zip(span, [*span[1:], ""]))
    ]


def find_name_spellings(texts):
    """Return the set of person-name spellings found in each text."""
    mentions_by_text = [find_name_mentions(text) for text in texts]
    occurrences = [
        (
            mention.title,
            mention.spelling.lower(),
            "" if mention.is_inverted else mention.following.lower(),
        )
        for mentions in mentions_by_text
        for mention in mentions
    ]
    mention_counts = Counter(word for _, word, _ in occurrences)
    token_counts = Counter(
        token.strip(".,") for text in texts for token in set(text.split())
    )
    proper_nouns = {
        word for word in mention_counts if token_counts[word] <= mention_counts[word]
    } | KNOWN_GIVEN_NAMES
    bigrams = {(word, next_word) for _, word, next_word in occurrences if next_word}
    email_local_parts = {
        regex.sub(r"\P{L}", "", local_part.lower())
        for text in texts
        for local_part in regex.findall(r"(\S+)@", text)
    }

    given_names = KNOWN_GIVEN_NAMES | {
        word
        for title, word, next_word in occurrences
        if title and next_word in proper_nouns
    }
    given_names |= {
        a
        for a, b in bigrams
        if {a, b} <= proper_nouns and {a + b, b + a, a[0] + b} & email_local_parts
    }
    name_parts = given_names | {word for title, word, _ in occurrences if title}

    def is_name_continuation(word, next_word, trust_given_names=True):
        is_trusted_given_name = (
            trust_given_names and word in given_names and word in proper_nouns
        )
        return word in name_parts and (
            is_trusted_given_name
            or next_word in proper_nouns
            and (word in given_names or word in proper_nouns)
        )

    for step in range(EXPANSION_STEPS):
        surnames, given_name_scores = (
            name_parts & proper_nouns
        ) - given_names, Counter()
        for word, next_word in bigrams if step < EXPANSION_STEPS - 1 else ():
            given_name_scores[word] += 1 if next_word in surnames else -1
        new_given_names = {
            word
            for word in given_name_scores
            if word in proper_nouns and given_name_scores[word] >= 0
        }
        name_parts = (
            name_parts
            | new_given_names
            | {
                next_word
                for word, next_word in bigrams
                if is_name_continuation(word, next_word)
            }
        )
        given_names = given_names | new_given_names

    name_usage_counts = Counter()
    for title, word, next_word in occurrences:
        is_name_pair = next_word in name_parts and is_name_continuation(word, next_word)
        name_usage_counts.update(
            [word] * bool(title or is_name_pair) + [next_word] * is_name_pair
        )
    standalone_names = {
        word
        for word in (name_parts & proper_nouns) - KNOWN_GIVEN_NAMES
        if name_usage_counts[word] >= MIN_STANDALONE_RATIO * mention_counts[word]
    }

    def select_name_spellings(mentions):
        names = set(standalone_names)
        for mention in mentions:
            word = mention.spelling.lower()
            next_word = mention.following.lower()
            if mention.is_inverted:
                is_name_pair = (
                    word in (name_parts & proper_nouns) - given_names
                    and next_word in given_names & proper_nouns
                )
            else:
                is_name_pair = next_word in name_parts and is_name_continuation(
                    word, next_word, not mention.following.isupper()
                )
            names |= (
                {word, next_word}
                if is_name_pair
                else {word} if mention.title else set()
            )
        return {
            mention.spelling
            for mention in mentions
            if mention.spelling.lower() in names
        }

    return [select_name_spellings(mentions) for mentions in mentions_by_text]
