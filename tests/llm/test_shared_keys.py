"""Test shared-key detection against key counts computed in plain Python."""

from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows_equal, session_settings
from tillwise.llm.shared_keys import find_ids_with_shared_keys
from tillwise.runtime import create_local_df

SCHEMA = "id long, hashes array<long>"


@pytest.mark.parametrize("range_keys", [10**6, 50], ids=["two ranges", "many ranges"])
def test_finds_duplicate_keys_within_and_across_batches(spark, range_keys):
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, 20_000)
    rows = [
        (n, rng.choice(hashes, n % 5).tolist() + [7] * (n % 3 == 0))
        for n in range(1_000)
    ]
    rows += [
        (-1, [-(2**63)]),
        (-2, [-(2**63)]),
        (-3, [2**63 - 1]),
        (-3, [2**63 - 1]),
        (-4, [0]),
    ]
    key_counts = Counter(key for _, keys in rows for key in keys)
    expected = {
        (row_id,) for row_id, keys in rows if any(key_counts[key] > 1 for key in keys)
    }
    assert 400 < len(expected) < 600
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        df = create_local_df(spark, rows, SCHEMA).repartition(3)
        assert_rows_equal(
            find_ids_with_shared_keys(df, "hashes", key_counts.total(), range_keys),
            expected,
        )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [])], [(1, [1, 2]), (2, [3])]],
    ids=["no rows", "no keys", "no repeats"],
)
def test_returns_no_rows_without_shared_keys(spark, rows):
    assert (
        find_ids_with_shared_keys(
            create_local_df(spark, rows, SCHEMA), "hashes", 0
        ).collect()
        == []
    )
