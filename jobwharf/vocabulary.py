"""Domain constants and keyword lists. Most are default values for operator parameters."""

from __future__ import annotations

from typing import NamedTuple

BOARD_HOST = "https://jobs.example"

# Path segment that identifies a job posting URL.
JOB_PATH = "/job/"

# Table name that a pushed payload must specify.
SERVING_TABLE_NAME = "jobsprofiles"

# Columns that have the same value in every row of the serving table.
SERVING_CONSTANTS = {"source": "job_board", "country": "Australia", "status": "active"}

# City labels for locations in reports. If a location matches several, the first listed takes precedence.
REPORT_CITIES = (
    "Sydney",
    "Melbourne",
    "Brisbane",
    "Perth",
    "Adelaide",
    "Canberra",
    "Darwin",
    "Hobart",
)

# Values of the serving table's city column, in the same order of precedence.
SERVING_CITIES = ("sydney", "melbourne", "brisbane", "perth", "adelaide")

# The country, its capital cities and its state codes.
REGION_KEYWORDS = (
    "australia",
    "australian",
    "sydney",
    "melbourne",
    "brisbane",
    "perth",
    "adelaide",
    "canberra",
    "darwin",
    "hobart",
    "nsw",
    "vic",
    "qld",
    "wa",
    "sa",
    "tas",
    "nt",
    "act",
)

# Subset of the region keywords that the quality check matches against company names.
MONITOR_KEYWORDS = ("australia", "australian", "sydney", "melbourne", "brisbane")

# Boards treated as Australian when no table of known companies is provided.
KNOWN_COMPANIES = (
    "atlassian",
    "canva",
    "afterpay",
    "xero",
    "wisetech",
    "seek",
    "carsales",
    "realestate",
    "domain",
    "rea-group",
    "commonwealth-bank",
    "anz",
    "westpac",
    "nab",
    "macquarie",
    "telstra",
    "optus",
    "tpg",
    "woolworths",
    "coles",
    "bhp",
    "rio-tinto",
    "fortescue",
    "woodside",
    "origin",
    "qantas",
    "virgin-australia",
    "jetstar",
    "flight-centre",
    "medibank",
    "bupa",
    "nib",
    "ahm",
    "hcf",
    "australian-super",
    "rest",
    "hostplus",
    "united-super",
    "airtasker",
    "hipages",
    "service-seeking",
    "oneflare",
    "prospa",
    "societyone",
    "ratesetter",
    "money-me",
    "zip",
    "humm",
    "laybuy",
    "klarna",
    "affirm",
    "culture-amp",
    "safetyculture",
    "enboard",
    "deputy",
    "myob",
    "reckon",
    "sage",
    "intuit",
    "wave",
    "square",
    "stripe",
    "paypal",
    "adyen",
    "braintree",
)

# Limits for a single crawl run.
RUN_LIMIT_SECONDS = 900
COMPANIES_PER_RUN = 15


class LogMarkers(NamedTuple):
    """Substrings that identify the crawl function's log events. If several match, the first listed takes precedence."""

    start: str = "开始执行"
    success: str = "爬虫执行成功"
    failure: str = "Lambda函数执行失败"
    duration: str = "执行时间"


LOG_MARKERS = LogMarkers()
