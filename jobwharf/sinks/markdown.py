"""Shared formatting helpers for Markdown reports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from jobwharf.functions.times import as_utc


def escape_inline_text(value: str | None) -> str:
    """Collapse a value onto one line and escape Markdown special characters."""
    if value is None:
        return "(none)"
    return re.sub(r"[\\`*\[\]<>]", r"\\\g<0>", " ".join(value.split())) or "(blank)"


def render_report(
    title: str, sections: Mapping[str, Sequence[str]], report_time: datetime
) -> str:
    blocks = [f"# {title}"]
    for heading, lines in sections.items():
        blocks += [f"## {heading}", "\n".join(lines) or "Nothing to report."]
    blocks.append(f"Report time: {as_utc(report_time):%Y-%m-%d %H:%M:%S} UTC")
    return "\n\n".join(blocks) + "\n"
