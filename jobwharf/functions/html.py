"""Extract links and element text from HTML pages with Arrow UDFs.

Any text is accepted as a page. An end tag closes all elements up to the nearest matching open tag, and is
ignored if there is none. Elements never close implicitly, and a tag truncated at the end of the page is dropped.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from jobwharf.functions.text import WHITESPACE

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_MARKUP = re.compile(
    rf"""<(?:
          !--.*?(?:-->|\Z)                                                      # a comment
        | (script|style)(?=[\s/>]){_TAG_BODY}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)   # an element of code
        | (/?[a-z][^\s/>]*+)({_TAG_BODY})>                                      # a tag and its attributes
        | /?[a-z].*                                                             # a tag cut short
        | [!?/][^>]*+>?                                                         # a doctype or the like
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{600,};?")


class Selector(NamedTuple):
    """Selects the first element with this tag and class token, or all matches, one per line, if ``every`` is set.

    A class containing a space must match the entire class attribute.
    """

    tag: str
    css_class: str = ""
    every: bool = False

    def __str__(self) -> str:
        return f"{self.tag}.{self.css_class}" if self.css_class else self.tag


def _unescape_entities(text: str) -> str:
    """Decode HTML entities. Oversized numeric references become U+FFFD to avoid Python's integer digit limit."""
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _get_attribute(tag_body: str, attribute_name: str) -> str | None:
    for name, *values in reversed(_ATTRIBUTE.findall(tag_body)):
        if name.lower() == attribute_name:
            return _unescape_entities("".join(values))
    return None


def _is_self_closing(tag: str, tag_body: str) -> bool:
    return tag in _VOID_TAGS or (
        tag_body.endswith("/") and _ATTRIBUTE.sub("", tag_body).endswith("/")
    )


def read_hrefs(page: str) -> list[str]:
    """Return the decoded href of each ``<a>`` element outside comments, scripts and styles."""
    hrefs = (
        _get_attribute(tag_body, "href")
        for _, tag, tag_body in _MARKUP.findall(page)
        if tag in ("a", "A")
    )
    return [href for href in hrefs if href is not None]


class TextExtractor:
    """Extracts text from multiple pages using a fixed set of selectors."""

    def __init__(self, selectors: Sequence[Selector]) -> None:
        self._selectors = selectors
        # Cache parsed tags, since pages from one site repeat the same few.
        self._describe = lru_cache(maxsize=4096)(self._describe_tag)

    def _describe_tag(self, tag: str, tag_body: str) -> tuple[str, bool, list[int]]:
        """Return the tag name, whether it is self-closing, and the indices of matching selectors."""
        name = tag.lower().removeprefix("/")
        classes = _get_attribute(tag_body, "class") or ""
        match_keys = {
            (name, css_class) for css_class in ("", classes, *classes.split())
        }
        matches = [
            index
            for index, sel in enumerate(self._selectors)
            if (sel.tag, sel.css_class) in match_keys
        ]
        return name, _is_self_closing(name, tag_body), matches

    def _find_spans(
        self, tags: list[str | None], tag_bodies: list[str]
    ) -> list[list[list[int]]]:
        """For each selector, return the text node range of each matching element. Text node i precedes tag i."""
        spans: list[list[list[int]]] = [[] for _ in self._selectors]
        open_elements: list[tuple[str, list[int]]] = []
        open_counts: dict[str, int] = defaultdict(int)
        for next_text_index, (tag, tag_body) in enumerate(
            zip(tags, tag_bodies), start=1
        ):
            if tag is None:
                continue
            name, is_void, matches = self._describe(tag, tag_body)
            if tag[0] != "/":
                span = [next_text_index, next_text_index if is_void else len(tags) + 1]
                for index in matches:
                    spans[index].append(span)
                if not is_void:
                    open_elements.append((name, span))
                    open_counts[name] += 1
            elif open_counts[name]:
                closed_tag = None
                while closed_tag != name:
                    closed_tag, span = open_elements.pop()
                    open_counts[closed_tag] -= 1
                    span[1] = next_text_index
        return spans

    def read(self, page: str) -> list[str | None]:
        """Return each selector's text, or None if unmatched. Text nodes are trimmed and joined with no separator."""
        parts = _MARKUP.split(page)
        text_nodes = parts[0::4]
        texts = []
        for selector, spans in zip(
            self._selectors, self._find_spans(parts[2::4], parts[3::4])
        ):
            lines = [
                "".join(
                    [
                        _unescape_entities(node).strip(WHITESPACE)
                        for node in text_nodes[start:end]
                    ]
                )
                for start, end in (spans if selector.every else spans[:1])
            ]
            texts.append("\n".join(lines) if lines else None)
        return texts


def extract_hrefs(body: Column | str) -> Column:
    """Return an array of the page's hrefs in document order. A null body yields an empty array."""

    @arrow_udf("array<string>")
    def hrefs_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [read_hrefs(page or "") for page in pages.to_pylist()],
            pa.list_(pa.string()),
        )

    return hrefs_udf(make_valid_utf8(body))


def extract_element_texts(body: Column | str, selectors: Sequence[Selector]) -> Column:
    """Return an array with the text for each selector, with null where no element matches."""

    @arrow_udf("array<string>")
    def element_texts_udf(pages: pa.Array) -> pa.Array:
        extractor = TextExtractor(selectors)
        return pa.array(
            [extractor.read(page or "") for page in pages.to_pylist()],
            pa.list_(pa.string()),
        )

    return element_texts_udf(make_valid_utf8(body))
