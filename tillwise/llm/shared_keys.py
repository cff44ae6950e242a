"""Find rows that share a hashed key with another row, optimised for the case where most keys are unique.

Shuffling one row per key would cost more than computing the keys. Instead, each batch packs its distinct keys into
one row per key range, and each range's task finds the duplicates by sorting. The number of ranges scales to keep
their size bounded, and a hot key is shuffled only once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.llm.chunks import Columns, map_partitions
from tillwise.llm.words import to_list_array, distinct

# Approximate maximum number of keys per range.
KEYS_PER_RANGE = 2**18

_RANGE_BATCH_SCHEMA = (
    "range long, keys array<long>, ids array<long>, settled array<long>"
)


def find_ids_with_shared_keys(
    df: DataFrame, keys_col: str, n_keys: int, keys_per_range: int = KEYS_PER_RANGE
) -> DataFrame:
    """Return the distinct ``id`` values of rows with a key that occurs more than once.

    Ids must be non-null integers, and ``keys_col`` must contain arrays of uniformly distributed 64-bit hashes.
    ``n_keys`` is the approximate total key count. It only sizes the tasks and does not affect the result.
    """
    shift = 64 - max((n_keys // keys_per_range).bit_length(), 1)

    def partition_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _partition_keys_by_range(batch["id"], batch[keys_col], shift)
            for batch in batches
        )

    range_batches = map_partitions(
        df.select("id", keys_col), partition_batches, _RANGE_BATCH_SCHEMA
    )
    return (
        range_batches.groupBy("range")
        .applyInArrow(_find_shared_key_ids_in_range, "id long")
        .distinct()
    )


def _partition_keys_by_range(
    row_ids: pa.Array, row_keys: pa.Array, shift: int
) -> Columns:
    """Range-partition a batch's distinct keys. Ids with an in-batch duplicate (``settled``) are spread evenly."""
    exploded_ids = row_ids.to_numpy().repeat(pc.list_value_length(row_keys).to_numpy())
    keys, ids, in_batch_ids = _deduplicate_keys(
        row_keys.flatten().to_numpy(), exploded_ids
    )
    ranges, starts = np.unique(keys >> shift, return_index=True)
    offsets = np.append(starts, len(keys))
    in_batch_offsets = np.linspace(0, len(in_batch_ids), len(offsets))
    return (
        ranges,
        to_list_array(keys, offsets),
        to_list_array(ids, offsets),
        to_list_array(in_batch_ids, in_batch_offsets),
    )


def _find_shared_key_ids_in_range(parcels: pa.Table) -> pa.Table:
    keys, ids, in_batch_ids = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("keys", "ids", "settled")
    )
    *_, cross_batch_ids = _deduplicate_keys(keys, ids)
    return pa.table({"id": np.union1d(cross_batch_ids, in_batch_ids)})


def _deduplicate_keys(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one representative id per key, and all ids that have a duplicate key."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    duplicates = np.flatnonzero(keys[1:] == keys[:-1])
    return (
        np.delete(keys, duplicates),
        np.delete(ids, duplicates),
        distinct(ids[np.append(duplicates, duplicates + 1)]),
    )
