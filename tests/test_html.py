"""Tests for HTML text and link extraction. All markup, valid or malformed, is synthetic."""

import subprocess
import sys
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from jobwharf.functions.html import (
    Selector,
    TextExtractor,
    extract_element_texts,
    extract_hrefs,
    read_hrefs,
)
from tests.naive_crawler import Page
from tests.support import assert_rows_equal


def read_texts(page, selectors):
    return TextExtractor(selectors).read(page)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ('<div class="x"> A <b>B</b> </div>', "AB"),
        ("<DIV id=1 CLASS='big x'>a</Div>b", "a"),
        ('<div class="X">a</div><div class="x-old">b</div>', None),
        ('<div class="x"></div><div class="x">later</div>', ""),
        (
            '<div class="x">a <!--c--> b<script>"</div>"</script><style>p{}</style>c</div>',
            "abc",
        ),
        ('<div class="x">&nbsp;a &lt; b &amp; 1 < 2\u3000</div>', "a < b & 1 < 2"),
        ('<div class="x"><div>a</div>b</i>c</div>d', "abc"),
        ('<p><div class="x">a<p>b</p>c</p>d</div>', "abc"),
        ('<br><div class="x">a</br>b</div>', "ab"),
        ('<div class="x"/>a', ""),
        ("<div class=x title=a/>b</div>", "b"),
        ('<div title="a>b" class="x">c', "c"),
        ('<div class="x">a<a href="/cut', "a"),
        ('<div class="x">a<!-- cut </div>', "a"),
    ],
)
def test_extracts_element_text(page, expected):
    assert read_texts(page, [Selector("div", "x")]) == [expected]


def test_class_selector_with_space_matches_whole_attribute():
    page = (
        '<div class="a b">1</div><div class="b a">2</div><div class="a b c">3</div><div class="a b"></div>'
        * 2
    )
    assert read_texts(page, [Selector("div", "a b", every=True)]) == ["1\n\n1\n"]


def test_extracts_anchor_hrefs():
    page = """<a href="/a?x=1&amp;y=2"><A\nHREF=/b><a data-href="/no" href = ' /c '><a name="top"><a href>
        <abbr href="/no"><!-- <a href="/no"> --><script>'<a href="/no">'</script><img alt='<a href="/no">'>
        <a title="href=/no" href="/d">"""
    assert read_hrefs(page) == ["/a?x=1&y=2", "/b", " /c ", "", "/d"]


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", "<script>", '<a b="', "<div>", "</i>", "<", "<!", "<a b=c "]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    read_texts(unit * 100_000, [Selector("div")])
    read_hrefs(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_tolerates_invalid_utf8_and_oversized_entities(spark):
    body = lit(b"<a href=/\xff><h1>a&#" + b"9" * 5_000 + b";b").cast("string")
    result_df = spark.range(1).select(
        extract_hrefs(body).alias("links"),
        extract_element_texts(body, [Selector("h1")]).alias("texts"),
    )
    assert_rows_equal(result_df, [(["/\ufffd"], ["a\ufffdb"])])


def test_pickled_parser_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['jobwharf'] = None; print(pickle.load(sys.stdin.buffer)('<a href=x>'))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(read_hrefs),
        capture_output=True,
    )
    assert result.stdout.strip() == b"['x']", result.stderr


_FRAGMENTS = [
    "<div>",
    '<div class="x">',
    "<DIV CLASS=x>",
    "<div class='y x'>",
    "<div/>",
    "</div>",
    "<span class=x>",
    "</span>",
    "<h1>",
    "</H1>",
    "<p>",
    "</p>",
    "<br>",
    "<br/>",
    '<a href="/a&amp;b">',
    "<a href=/c/>",
    "</a>",
    "<!-- <a href='/no'></div> -->",
    "<script>a<b;'</div>'</script>",
    "word",
    " ",
    "&nbsp;",
    "&lt;",
    "1 < 2",
    "é\n",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join))
def test_matches_stdlib_parser(body):
    selectors = [
        Selector("h1"),
        Selector("div", "x"),
        Selector("span", "x"),
        Selector("a"),
    ]
    reference_page = Page(body)
    assert read_texts(body, selectors) == [
        reference_page.text(str(selector)) for selector in selectors
    ]
    assert read_hrefs(body) == reference_page.hrefs()
