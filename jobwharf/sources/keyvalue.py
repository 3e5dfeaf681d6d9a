"""Decode key-value records, whose ``item`` maps attribute names to type-tagged values: ``{"team": {"S": "Brand"}}``.

Tag ``S`` marks a string and tag ``N`` a number encoded as a string. Values with other tags are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, nvl2, when

from jobwharf.functions import json
from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.times import from_epoch_seconds, parse_iso
from jobwharf.schemas import TEXT_FIELDS

# A record is complete if all of these attributes are present, regardless of their values.
REQUIRED_ATTRIBUTES = ("job_title", "company_name", "description")


def _get_tagged_value(column: str, path: str, tag: str) -> Column:
    return json.in_full(json.as_string(json.member(column, f"{path}.{tag}")))


def _decimal_text_or_null(text: Column) -> Column:
    """Return ``text`` if it is a decimal number, else null. Spark's cast alone would accept 'NaN', '1d' and '0x1p3'."""
    return when(text.rlike(r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"), text)


def decode_attributes(records: DataFrame) -> DataFrame:
    """Return one row per ``item_id`` and ``attribute`` tagged S or N, decoded into ``text_value`` or ``number_value``."""
    exploded_entries = explode(
        json.member("document", "$", "map<string, variant>")
    ).alias("attribute", "value")
    attributes = json.with_document(records, "item").select(
        "item_id", "long_texts", exploded_entries
    )
    tagged_values = with_columns_no_pushdown(
        attributes,
        text_value=_get_tagged_value("value", "$", "S"),
        digits=_get_tagged_value("value", "$", "N"),
    )
    number_value = when(
        isnull("text_value"), _decimal_text_or_null(col("digits")).try_cast("double")
    )
    return tagged_values.filter("text_value is not null or digits is not null").select(
        "item_id",
        json.in_full("attribute").alias("attribute"),
        "text_value",
        number_value.alias("number_value"),
    )


def decode_postings(records: DataFrame) -> DataFrame:
    """Decode each record into a posting with ``item_id``, the text fields, ``scraped_at`` and ``is_complete``."""
    time_text = _get_tagged_value("document", "$.scraped_at", "S")
    epoch_seconds = _decimal_text_or_null(
        _get_tagged_value("document", "$.scraped_at", "N")
    )
    is_complete = lit(True)
    for name in REQUIRED_ATTRIBUTES:
        is_complete &= json.member("document", f"$.{name}").isNotNull()
    return (
        json.with_document(records, "item")
        .withColumn("time_text", time_text)
        .select(
            "item_id",
            *(
                _get_tagged_value("document", f"$.{name}", "S").alias(name)
                for name in TEXT_FIELDS
            ),
            nvl2(
                "time_text", parse_iso("time_text"), from_epoch_seconds(epoch_seconds)
            ).alias("scraped_at"),
            is_complete.alias("is_complete"),
        )
    )
