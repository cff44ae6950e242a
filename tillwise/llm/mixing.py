"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Block slots in the mix are
allocated to sources by highest quotient. Each shard gets a consecutive range of slots, so its integer quotas
follow the weights. A source fills its slots in epochs: each epoch starts at a seeded block and makes one
wrap-around pass, so no block is repeated until all have been sampled.

Only ids and sizes are shuffled, and a source's documents are never collected into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.llm.apportionment import allocate_capped_shares, sainte_lague
from tillwise.llm.chunks import Columns, map_partitions, map_texts, row_key
from tillwise.llm.words import sizes_to_offsets, count_words
from tillwise.operators.ranking import with_preceding_weight
from tillwise.runtime import collect_at_most, materialize, create_local_df

# Per-source totals are collected to the driver and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 200_000

COLUMNS = ("doc_id", "source", "text")
BLOCK_WORDS = 1_024
SHARD_BLOCKS = 4_096

# The block size is reduced until sources average this many blocks, which limits per-source rounding error.
_BLOCKS_PER_SOURCE = 1_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. ``key`` identifies an input row, and ``key.id`` is its id.

    - ``documents``: each row's ``key``, ``size``, ``source_size`` and ``target``, the number of words ``taken``
      from it (including repeats), and ``copies``, the number of times its middle word is sampled.
    - ``quotas``: the number of ``blocks`` per ``shard`` and ``source``.
    - ``spans``: the word range ``start`` to ``end`` (exclusive) sampled from each ``key``, by ``shard`` and ``epoch``.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = SEED,
    columns: tuple[str, str, str] = COLUMNS,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, sampling each word at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence that is cycled over
    the sources in code point order. Null counts as a source and sorts last. A source's shortfall is redistributed
    to the others by weight. Words are split on ASCII whitespace; null and blank texts have size 0 and are never
    sampled. Duplicate rows and null ids are treated as ordinary documents. Only the id, source and text ``columns``
    are read, and empty input gives an empty mix. The result is deterministic for the same rows and seed, regardless
    of row order or partitioning.
    """
    spark, (id_col, source_col, text_col) = docs.sparkSession, columns
    doc_sizes = docs.select(
        row_key(*columns),
        F.col(source_col).cast("string"),
        map_texts(count_words, "long", text_col),
    )
    doc_sizes = materialize(doc_sizes.toDF("key", "source", "size"))
    totals = collect_at_most(
        doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "the sources"
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [name for name, _ in totals]
    sizes = np.array([size for _, size in totals], np.int64)
    weight_values = (
        [weights.get(name, 0) for name in names]
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    source_weights = np.array(list(islice(weight_values, len(names))), float)

    targets = allocate_capped_shares(
        source_weights, max_epochs * sizes, budget_share * sizes.sum()
    )
    block_size = int(
        np.clip(
            targets.sum() / (_BLOCKS_PER_SOURCE * max(len(names), 1)), 1, block_words
        )
    )
    n_blocks = -(-sizes // block_size)
    n_slots = round((targets * n_blocks / np.maximum(sizes, 1)).sum())
    source_stats = [
        values.tolist()
        for values in (sizes, targets, n_blocks, sizes_to_offsets(sizes)[:-1])
    ]
    schema = "party int, name string, source_size long, target double, n_blocks long, first_word long"
    sources = F.broadcast(
        create_local_df(spark, zip(range(len(names)), names, *source_stats), schema)
    )

    quotas = _allocate_shard_quotas(
        spark, source_weights, max_epochs * n_blocks, n_slots, shard_blocks
    ).join(sources, "party")
    sort_keys = [F.asc_nulls_last("source"), F.xxhash64(F.lit(seed), "key"), "key"]
    doc_offsets = with_preceding_weight(doc_sizes, sort_keys, "size")[0].join(
        sources, F.col("source").eqNullSafe(F.col("name"))
    )
    doc_offsets = materialize(
        doc_offsets.withColumn("offset", F.col("before") - F.col("first_word"))
    )
    spans = _blocks_to_spans(doc_offsets, _select_blocks(quotas, seed), block_size)

    midpoint = F.expr("size div 2")
    sample_counts = spans.groupBy("before", "size").agg(
        F.sum(F.col("end") - F.col("start")).alias("taken"),
        F.count_if((F.col("start") <= midpoint) & (midpoint < F.col("end"))).alias(
            "copies"
        ),
    )
    documents = doc_offsets.join(sample_counts, ["before", "size"], "left").fillna(
        {"taken": 0, "copies": 0}
    )
    return MixPlan(
        documents.select("key", "size", "source_size", "target", "taken", "copies"),
        quotas.select("shard", F.col("name").alias("source"), "blocks"),
        spans.select("key", "shard", "epoch", "start", "end"),
    )


def apply_mix(
    docs: DataFrame, plan: MixPlan, columns: tuple[str, str, str] = COLUMNS
) -> DataFrame:
    """Repeat each row of the DataFrame that ``plan`` was built from ``copies`` times, with all columns unchanged.

    Rows with the same id, source and text are indistinguishable; each gets their mean copy count, rounded up.
    """
    copy_counts = plan.documents.groupBy("key").agg(
        F.ceil(F.avg("copies")).cast("int").alias("copies")
    )
    keyed_rows = docs.select(row_key(*columns).alias("key"), F.struct("*").alias("row"))
    explode_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
    return (
        keyed_rows.join(copy_counts.hint("shuffle_hash"), "key")
        .withColumn("copy", explode_copies)
        .select("row.*")
    )


def _allocate_shard_quotas(
    spark: SparkSession,
    weights: np.ndarray,
    caps: np.ndarray,
    n_slots: int,
    shard_blocks: int,
) -> DataFrame:
    """Return the ``blocks`` allocated per shard and source index (``party``), and its total in ``earlier`` shards."""

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, ends = (
                sainte_lague(weights, caps, min(n * shard_blocks, n_slots))
                for n in (shard, shard + 1)
            )
            source_ids = np.flatnonzero(ends - starts)
            yield [shard] * len(source_ids), source_ids.tolist(), starts[source_ids], (
                ends - starts
            )[source_ids]

    shards = spark.range(math.ceil(n_slots / shard_blocks))
    return map_partitions(
        shards, apportion, "shard long, party int, earlier long, blocks long"
    )


def _select_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    slots = quotas.withColumn(
        "seat", F.explode(F.sequence("earlier", F.col("earlier") + F.col("blocks") - 1))
    )
    slots = slots.withColumn("epoch", F.expr("seat div n_blocks"))
    start_block = F.pmod(F.xxhash64(F.lit(seed), "name", "epoch"), "n_blocks")
    return slots.select(
        "party",
        "shard",
        "epoch",
        ((start_block + F.col("seat")) % F.col("n_blocks")).alias("block"),
    )


def _blocks_to_spans(
    doc_offsets: DataFrame, selected_blocks: DataFrame, block_words: int
) -> DataFrame:
    block_range = F.expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    doc_blocks = doc_offsets.filter("size > 0").withColumn(
        "block", F.explode(block_range)
    )
    start = F.col("block") * block_words - F.col("offset")
    # Spark's size estimates ignore explode, so without the hint it might broadcast the selected blocks.
    spans = doc_blocks.join(selected_blocks.hint("merge"), ["party", "block"])
    return spans.withColumns(
        {
            "start": F.greatest(start, F.lit(0)),
            "end": F.least(start + block_words, "size"),
        }
    )
