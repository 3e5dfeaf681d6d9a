"""Extraction of structured postings from stored posting pages.

Two crawlers parse the same site but expect different page layouts: the main crawler, and the
directory crawler, which starts from the company directory.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from jobwharf.functions import urls
from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.html import Selector, extract_element_texts
from jobwharf.functions.text import is_filled, null_if_empty, strip
from jobwharf.operators.grouping import salted_lookup_join, unpivot_values
from jobwharf.operators.pages import extract_run_pages, filter_successful_fetches
from jobwharf.schemas import DIRECTORY_TEXT_FIELDS, POSTING_FIELDS


@dataclass(frozen=True)
class PageLayout:
    """Selectors for each field, in priority order. The first selector with non-empty text provides the value.

    Fields in ``first_present`` use the first matching element, even if its text is empty.
    """

    fields: Mapping[str, tuple[Selector, ...]]
    first_present: tuple[str, ...] = ()

    @property
    def selectors(self) -> list[Selector]:
        return list(
            dict.fromkeys(
                selector
                for field_selectors in self.fields.values()
                for selector in field_selectors
            )
        )

    def read(self, body: Column | str) -> Column:
        """Extract the text for every selector, as input to ``values`` and ``suppliers``."""
        return extract_element_texts(body, self.selectors)

    def values(self, texts: Column) -> dict[str, Column]:
        """Return each field's text, or '' if it is missing from the page."""
        return {
            field: coalesce(*self._candidates(texts, field).values(), lit(""))
            for field in self.fields
        }

    def suppliers(self, texts: Column) -> dict[str, Column]:
        """Return the selector that provided each field's text, or 'none' if the field is empty."""
        return {field: self._supplier(texts, field) for field in self.fields}

    def _candidates(self, texts: Column, field: str) -> dict[Selector, Column]:
        """Return the text for each of a field's selectors. A null falls through to the next selector."""
        candidates = {}
        for selector in self.fields[field]:
            text = texts[self.selectors.index(selector)]
            text = strip(text) if selector.every else text
            candidates[selector] = (
                text if field in self.first_present else null_if_empty(text)
            )
        return candidates

    def _supplier(self, texts: Column, field: str) -> Column:
        candidates = self._candidates(texts, field).items()
        selector_names = (
            when(text == "", "none").when(text != "", str(selector))
            for selector, text in candidates
        )
        return coalesce(*selector_names, lit("none"))


MAIN_LAYOUT = PageLayout(
    {
        "job_title": (Selector("h1"), Selector("h2")),
        "company_name": (Selector("div", "company-name"),),
        "location": (Selector("div", "location"), Selector("span", "location")),
        "department": (Selector("div", "department"), Selector("span", "department")),
        "team": (Selector("div", "team"), Selector("span", "team")),
        "description": (
            Selector("div", "description"),
            Selector("div", "content"),
            Selector("div", "job-description"),
        ),
        "requirements": (Selector("div", "requirements"),),
        "benefits": (Selector("div", "benefits"),),
    },
    first_present=("description",),
)

DIRECTORY_LAYOUT = PageLayout(
    {
        "job_title": (
            Selector("h2", "posting-headline"),
            Selector("h1", "posting-headline"),
            Selector("h1"),
        ),
        "company_name": (
            Selector("a", "company-link"),
            Selector("div", "company-name"),
        ),
        "location": (
            Selector("div", "posting-categories"),
            Selector("div", "location"),
        ),
        "department": (Selector("div", "department"),),
        "team": (Selector("div", "team"),),
        "description": (Selector("div", "section page-centered", every=True),),
    }
)

# Fields whose absence suggests a page layout that the main crawler does not support.
_COVERED_FIELDS = (
    "job_title",
    "company_name",
    "location",
    "department",
    "team",
    "description",
)


def _parse_posting_fetches(fetches: DataFrame, layout: PageLayout) -> DataFrame:
    """Parse each successful posting fetch into ``fetch_id``, ``job_url``, ``scraped_at`` and ``texts``."""
    parsed = with_columns_no_pushdown(
        filter_successful_fetches(fetches).filter(urls.is_job_link("url")),
        texts=layout.read("body"),
    )
    return parsed.select(
        "fetch_id",
        col("url").alias("job_url"),
        col("fetched_at").alias("scraped_at"),
        "texts",
    )


def _to_main_postings(pages: DataFrame, company_path: Column) -> DataFrame:
    """Add the main layout's fields, falling back to ``company_path`` when the company name is missing."""
    field_values = MAIN_LAYOUT.values(col("texts"))
    field_values["company_name"] = coalesce(
        null_if_empty(field_values["company_name"]), company_path
    )
    return pages.withColumns({**field_values, "company_path": company_path})


def _to_directory_postings(pages: DataFrame) -> DataFrame:
    """Add the directory layout's fields, dropping pages that are missing a title or company name."""
    postings = pages.withColumns(DIRECTORY_LAYOUT.values(col("texts")))
    return postings.filter(is_filled("job_title") & is_filled("company_name"))


def extract_main_postings(fetches: DataFrame) -> DataFrame:
    """Extract a posting from every stored posting page using the main crawler's layout."""
    postings = _to_main_postings(
        _parse_posting_fetches(fetches, MAIN_LAYOUT), urls.first_path_segment("job_url")
    )
    return postings.select("fetch_id", *POSTING_FIELDS)


def extract_directory_postings(fetches: DataFrame) -> DataFrame:
    """Extract postings that have a title and company name from stored pages using the directory crawler's layout."""
    postings = _to_directory_postings(_parse_posting_fetches(fetches, DIRECTORY_LAYOUT))
    return postings.select("fetch_id", *DIRECTORY_TEXT_FIELDS, "scraped_at")


def selector_coverage(fetches: DataFrame) -> DataFrame:
    """Count, per board and field, the posting pages where each of the main crawler's selectors provided the text."""
    matched_selectors = MAIN_LAYOUT.suppliers(col("texts"))
    pages = _parse_posting_fetches(fetches, MAIN_LAYOUT).withColumn(
        "company_path", urls.first_path_segment("job_url")
    )
    field_selectors = unpivot_values(
        {field: matched_selectors[field] for field in _COVERED_FIELDS},
        "field",
        "selector",
    )
    counts = (
        pages.select("company_path", field_selectors)
        .groupBy("company_path", "field", "selector")
        .count()
    )
    share = col("pages") / F.sum("pages").over(
        Window.partitionBy("company_path", "field")
    )
    return counts.withColumnRenamed("count", "pages").withColumn("share", share)


def _join_linked_pages(
    fetches: DataFrame, boards: DataFrame, layout: PageLayout
) -> DataFrame:
    """Join each of the boards' ``job_urls`` to the page fetched for it in the same run."""
    links = boards.select(
        "run_id", "slug", posexplode("job_urls").alias("position", "job_url")
    )
    pages = extract_run_pages(
        fetches.filter(urls.is_job_link("url")),
        scraped_at=col("fetched_at"),
        texts=layout.read("body"),
    ).withColumnRenamed("url", "job_url")
    return salted_lookup_join(
        links, pages, ["run_id", "job_url"], spread_by=["slug", "position"]
    )


def crawl_main_postings(fetches: DataFrame, boards: DataFrame) -> DataFrame:
    """Return one posting per fetched job link in ``boards``, with ``run_id`` and the link's ``position``."""
    postings = _to_main_postings(
        _join_linked_pages(fetches, boards, MAIN_LAYOUT), col("slug")
    )
    return postings.select("run_id", "position", *POSTING_FIELDS)


def crawl_directory_postings(fetches: DataFrame, boards: DataFrame) -> DataFrame:
    """Like ``crawl_main_postings``, but use the directory crawler's layout and include the board's ``slug``."""
    postings = _to_directory_postings(
        _join_linked_pages(fetches, boards, DIRECTORY_LAYOUT)
    )
    return postings.select(
        "run_id", "slug", "position", *DIRECTORY_TEXT_FIELDS, "scraped_at"
    )
