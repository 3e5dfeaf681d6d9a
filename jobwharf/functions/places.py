"""City extraction from free-text locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower

from jobwharf.functions.text import first_matching_label, null_if_empty, strip
from jobwharf.vocabulary import REPORT_CITIES


def extract_city(
    location: Column | str, cities: Sequence[str] = REPORT_CITIES
) -> Column:
    """Return the first entry of ``cities`` that the location contains, ignoring case, as spelled in ``cities``."""
    return first_matching_label(
        lower(location), {city.lower(): city for city in cities}
    )


def normalize_location(
    location: Column | str, cities: Sequence[str] = REPORT_CITIES
) -> Column:
    """Return a location's grouping key for reports: its city, falling back to its trimmed text, or null if blank."""
    return coalesce(extract_city(location, cities), null_if_empty(strip(location)))
