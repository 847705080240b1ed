"""Set operations on bit-packed keys match the same operations on unpacked keys."""

import random
from collections import Counter

import pytest

from scorebox.operators.key_sets import (
    find_missing_keys,
    find_duplicate_keys,
    deduplicate_rows,
)
from tests.building import frame, table
from tests.comparing import assert_same_rows, collect_rows

NUMBERS = [None, -(2**31), -65, -8, -1, 0, 1, 2, 7, 8, 63, 64, 2**31 - 1]
VALUES = {
    "INT": NUMBERS,
    "BIGINT": [*NUMBERS, -(2**63), 2**63 - 1],
    "STRING": [None, "", "a"],
}


@pytest.mark.parametrize(
    "types", ["BIGINT", "STRING INT INT", "INT STRING", "INT BIGINT INT"]
)
def test_missing_and_duplicate_keys_match_python_reference(spark, types):
    rng, dtypes = random.Random(1), types.split()
    schema = ", ".join(f"`part.{i}` {dtype}" for i, dtype in enumerate(dtypes))
    left_keys, right_keys = (
        [
            tuple(rng.choice(VALUES[dtype]) for dtype in dtypes)
            for _ in range(9 ** len(dtypes))
        ]
        for _ in range(2)
    )
    left_df = frame(spark, left_keys, schema)
    right_df = frame(spark, right_keys, schema)
    assert_same_rows(
        find_missing_keys(left_df, right_df), list(set(left_keys) - set(right_keys))
    )
    assert_same_rows(
        find_duplicate_keys(left_df),
        [key for key, count in Counter(left_keys).items() if count > 1],
    )


def test_removes_exact_duplicates_and_keeps_distinct_rows_with_same_key(spark):
    rows = [
        {"over": over, "number": n}
        for over in (0, 9)
        for n in range(6)
        for _ in range(n)
    ]
    rows += [{"over": 20, "match_number": None, "runs": runs} for runs in (1, 2)]
    delivery_df = table(
        spark, "db_delivery", [*rows, *[{"over": 30}] * 3, {"over": 40}]
    )
    assert_same_rows(
        deduplicate_rows(delivery_df), list(set(collect_rows(delivery_df)))
    )
