"""URL helpers for a job board site with a home page, boards at ``/slug`` and posting URLs containing ``/job/``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    regexp_extract,
    substr,
    transform,
    when,
)

from jobwharf.functions.text import as_column
from jobwharf.vocabulary import JOB_PATH


def to_absolute_url(href: Column | str, host: str) -> Column:
    """Prepend ``host`` if ``href`` starts with a slash. No other normalisation is applied."""
    href = as_column(href)
    return when(href.startswith("/"), concat(lit(host), href)).otherwise(href)


def is_job_link(url: Column | str) -> Column:
    return as_column(url).contains(JOB_PATH)


def is_company_link(href: Column | str, min_length: int = 1) -> Column:
    """Return whether ``href`` has the form ``/slug``, with a slug of at least ``min_length`` characters."""
    return as_column(href).rlike(rf"^/[^/]{{{min_length},}}+\z")


def is_board_url(url: Column | str, host: str) -> Column:
    return as_column(url).rlike(rf"^{re.escape(host)}/[^/]++\z")


def extract_board_slug(url: Column | str, host: str) -> Column:
    return substr(url, lit(len(host) + 2))


def first_path_segment(url: Column | str) -> Column:
    return regexp_extract(url, r"^(?:[^:/?#]+:)?(?://[^/?#]*)?/?([^/?#]*)", 1)


def extract_company_slugs(hrefs: Column | str, min_length: int = 1) -> Column:
    """Return the distinct company slugs in a page's links."""
    links = F.filter(hrefs, lambda href: is_company_link(href, min_length))
    return array_distinct(transform(links, lambda href: substr(href, lit(2))))


def extract_job_urls(hrefs: Column | str, host: str) -> Column:
    """Return the absolute URLs of a page's job links, preserving order and duplicates."""
    return transform(
        F.filter(hrefs, is_job_link), lambda href: to_absolute_url(href, host)
    )
