"""Check that each query returns the same rows as its reference SQL, where one exists."""

import importlib

import pytest

from jobwharf.queries.catalogue import all_queries
from tests.support import assert_matches_sql


def _get_reference_sql(query) -> str | None:
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "name", [name for name, query in all_queries().items() if _get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = all_queries()[name]
    assert_matches_sql(query(spark, data_dir), _get_reference_sql(query), data_dir)
