"""A simple, unoptimized reference crawler that replays a list of fetches using the standard library's HTML parser."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.schemas import TEXT_FIELDS
from jobwharf.vocabulary import REGION_KEYWORDS, SERVING_CITIES
from tests.support import at

HOST = "https://jobs.example"


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    pieces: list[str] = field(default_factory=list)


class Page(HTMLParser):
    """HTML parser that collects every element of a page along with its descendant text nodes."""

    def __init__(self, body: str | None) -> None:
        super().__init__()
        self.elements: list[Element] = []
        self.unclosed: list[Element] = []
        self.pending = ""
        self.feed(body or "")
        self.close()
        self.end_piece()

    def end_piece(self) -> None:
        if not any(element.tag in ("script", "style") for element in self.unclosed):
            for element in self.unclosed:
                element.pieces.append(self.pending.strip())
        self.pending = ""

    def handle_data(self, data):
        self.pending += data

    def handle_comment(self, data):
        self.end_piece()

    def handle_starttag(self, tag, attrs):
        self.end_piece()
        self.elements.append(Element(tag, {name: value or "" for name, value in attrs}))
        if tag not in ("br", "img", "meta"):
            self.unclosed.append(self.elements[-1])

    def handle_endtag(self, tag):
        self.end_piece()
        matches = [
            index for index, element in enumerate(self.unclosed) if element.tag == tag
        ]
        if matches:
            del self.unclosed[matches[-1] :]

    def hrefs(self) -> list[str]:
        return [
            elem.attributes["href"]
            for elem in self.elements
            if elem.tag == "a" and "href" in elem.attributes
        ]

    def text(self, selector: str) -> str | None:
        tag, _, css_class = selector.partition(".")
        for element in self.elements:
            if element.tag == tag and (
                not css_class
                or css_class in element.attributes.get("class", "").split()
            ):
                return "".join(element.pieces)
        return None

    def first_filled(self, *selectors: str) -> tuple[str, str]:
        """Return (selector, text) for the first selector with non-empty text."""
        return next(
            (
                (selector, self.text(selector))
                for selector in selectors
                if self.text(selector)
            ),
            ("none", ""),
        )


def parse_main_fields(body: str | None) -> dict[str, tuple[str, str]]:
    page = Page(body)
    description_selectors = ("div.description", "div.content", "div.job-description")
    matched_selectors = [
        selector
        for selector in description_selectors
        if page.text(selector) is not None
    ]
    return {
        "job_title": page.first_filled("h1", "h2"),
        "company_name": page.first_filled("div.company-name"),
        **{
            name: page.first_filled(f"div.{name}", f"span.{name}")
            for name in ("location", "department", "team")
        },
        "description": page.first_filled(*matched_selectors[:1]),
        "requirements": page.first_filled("div.requirements"),
        "benefits": page.first_filled("div.benefits"),
    }


def build_main_posting(fetch: dict, slug: str) -> dict:
    text_fields = {
        name: text for name, (_, text) in parse_main_fields(fetch["body"]).items()
    }
    company_fields = {
        "company_name": text_fields["company_name"] or slug,
        "company_path": slug,
    }
    return {
        **text_fields,
        **company_fields,
        "job_url": fetch["url"],
        "scraped_at": fetch["fetched_at"],
    }


def directory_posting(fetch: dict) -> dict | None:
    page = Page(fetch["body"])
    sections = [
        e
        for e in page.elements
        if e.tag == "div" and e.attributes.get("class") == "section page-centered"
    ]
    posting = {
        "job_url": fetch["url"],
        "job_title": page.first_filled(
            "h2.posting-headline", "h1.posting-headline", "h1"
        )[1],
        "company_name": page.first_filled("a.company-link", "div.company-name")[1],
        "location": page.first_filled("div.posting-categories", "div.location")[1],
        "department": page.first_filled("div.department")[1],
        "team": page.first_filled("div.team")[1],
        "description": "\n".join(
            "".join(section.pieces) for section in sections
        ).strip(),
        "scraped_at": fetch["fetched_at"],
    }
    return posting if posting["job_title"] and posting["company_name"] else None


class CrawlRun:
    """Snapshot of the pages fetched successfully in one crawl run."""

    def __init__(self, fetches: list[dict]) -> None:
        self.started_at = min(fetch["fetched_at"] for fetch in fetches)
        sorted_fetches = sorted(fetches, key=lambda fetch: fetch["fetch_id"])
        self.pages = {
            fetch["url"]: fetch for fetch in sorted_fetches if fetch["status"] == 200
        }

    def body(self, url: str) -> str:
        return self.pages.get(url, {}).get("body") or ""

    def home_slugs(self) -> set[str]:
        return {
            href[1:]
            for href in Page(self.body(HOST)).hrefs()
            if re.fullmatch("/[^/]+", href)
        }

    def directory_slugs(self) -> list[str]:
        try:
            entries = json.loads(self.body(f"{HOST}/api/companies"))
        except ValueError:
            entries = None
        if isinstance(entries, list) and all(
            isinstance(entry, dict) for entry in entries
        ):
            return [
                entry["slug"]
                for entry in entries
                if isinstance(entry.get("slug"), str) and entry["slug"]
            ]
        return [slug for slug in self.home_slugs() if len(slug) > 1]

    def linked_pages(self, slug: str) -> Iterator[dict]:
        for href in Page(self.body(f"{HOST}/{slug}")).hrefs():
            url = HOST + href if href.startswith("/") else href
            if "/job/" in href and url in self.pages:
                yield self.pages[url]


def group_by_run(fetches: list[dict]) -> dict[int, CrawlRun]:
    run_ids = {fetch["run_id"] for fetch in fetches}
    return {
        run_id: CrawlRun([fetch for fetch in fetches if fetch["run_id"] == run_id])
        for run_id in run_ids
    }


def crawl_naively(fetches, known_slugs):
    """Return (run_id, posting, is_australian) for every posting the daily job extracts."""
    postings = []
    for run_id, run in group_by_run(fetches).items():
        for slug in run.home_slugs() | set(known_slugs):
            for posting in (
                build_main_posting(page, slug) for page in run.linked_pages(slug)
            ):
                company = f"{posting['company_name']}\n{slug}".lower()
                postings.append(
                    (
                        run_id,
                        posting,
                        any(
                            term in company for term in [*known_slugs, *REGION_KEYWORDS]
                        ),
                    )
                )
    return postings


def posting_to_tuple(posting):
    scraped_at = posting["scraped_at"]
    return *(posting[name] for name in TEXT_FIELDS), (
        at(scraped_at) if isinstance(scraped_at, str) else scraped_at
    )


def serving_rows(crawl_results):
    for _, posting, is_australian in crawl_results:
        city = next(
            (city for city in SERVING_CITIES if city in posting["location"].lower()),
            None,
        )
        job_id = f"{posting['company_name']}_{posting['job_title']}_20250301_000000"
        *text_values, scraped_at = posting_to_tuple(posting)
        if is_australian:
            yield job_id, *text_values, "job_board", scraped_at, SNAPSHOT_TIME, "Australia", "active", city
