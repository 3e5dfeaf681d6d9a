"""Command-line interface: ``python -m jobwharf COMMAND``. Options are derived from each command's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql.functions import struct

from jobwharf.commands import COMMANDS
from jobwharf.functions.json import to_json_with_nulls
from jobwharf.queries.catalogue import all_queries
from jobwharf.session import build_session

_OPTIONS = {
    "name": {
        "help": "one of the queries below",
        "choices": all_queries(),
        "metavar": "QUERY",
    },
    "data": {"help": "folder with the input tables"},
    "late": {"help": "folder whose crawl_pages table holds the late fetches"},
    "lake": {"help": "folder of the lake's JSON files"},
    "postings": {"help": "folder of the table that load-all-files wrote"},
    "landing": {"help": "folder where push payloads wait"},
    "serving": {"help": "folder of the serving table"},
    "quarantine": {"help": "folder of the table of rejected input"},
    "output": {"help": "folder that the job writes to"},
    "state": {"help": "folder where the stream keeps its progress"},
    "index": {"help": "folder of the index of newest pages"},
    "dimension": {
        "help": "the kind of list (default: %(default)s)",
        "choices": ("all", "company", "location"),
    },
    "label": {
        "help": "the exact company or location; without it, those that have none"
    },
    "model": {"help": "folder of the saved model"},
    "host": {"help": "address of the job board site (default: %(default)s)"},
    "slug": {"help": "the one company to crawl"},
    "batch": {
        "help": "a name for this batch; a batch of that name is written only once"
    },
    "every": {"help": "keep running, with a batch at this interval, like '1 minute'"},
    "company": {"help": "regular expression for the company's name"},
    "location": {"help": "regular expression for the location"},
    "limit": {
        "help": "rows on the page, 0 for all (default: %(default)s)",
        "type": int,
    },
    "skip": {"help": "rows before the page", "type": int},
    "keep_days": {
        "help": "age at which a file expires (default: %(default)s)",
        "type": int,
    },
    "test_from": {
        "help": "ISO-8601 time from which labels are held out",
        "type": datetime.fromisoformat,
    },
    "as_of": {
        "help": "ISO-8601 time of the run, in UTC by default (default: now)",
        "type": datetime.fromisoformat,
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobwharf", description="Job-postings ELT and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            default = (
                datetime.now(UTC) if parameter.name == "as_of" else parameter.default
            )
            kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_OPTIONS[parameter.name],
                **kwargs,
            )
        subparser.add_argument(
            "--result", help="write the whole result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            help="else print up to this many rows (default: 100)",
        )
    _add_query_list_to_help(subparsers.choices["query"])
    return parser


def _add_query_list_to_help(parser: argparse.ArgumentParser) -> None:
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:" + "".join(
        f"\n  {name:30}{query.__doc__}" for name, query in all_queries().items()
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    result_dir = options.pop("result")
    max_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobwharf").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
        return
    for (line,) in (
        result.limit(max_rows).select(to_json_with_nulls(struct("*"))).collect()
    ):
        print(line)
