"""Tests for WARC shard assignment against Python's ``bisect_right``."""

from bisect import bisect_right

import pytest

from jobwharf.llm.warc import _shard_index
from tests.llm.support import random_texts
from tests.support import evaluate_expression


@pytest.mark.parametrize("count", [0, 1, 7, 8, 100])
def test_shard_index_matches_bisect_right(spark, count):
    keys = [text[:2] for text in random_texts(300)] + ["", "\uffff", "😀"]
    bounds = sorted(keys[:count])
    assert evaluate_expression(spark, _shard_index("value", bounds), keys) == [
        bisect_right(bounds, key) for key in keys
    ]
