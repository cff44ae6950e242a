"""Near-duplicate detection using banded HyperMinHash sketches, without enumerating the pairs in a bucket.

1. Texts with identical shingle sets are deduplicated to their lowest id, so exact duplicates add no further cost.
2. Representatives with the same band key share a bucket, and only their texts are fetched. Oversized buckets are
   re-bucketed (see ``near_buckets``). Each text is assigned to the best *anchor* among its buckets. An anchor's
   members are partitioned into blocks of bounded size, and the anchor is replicated to each block.
3. A task matches the texts in a block by checking for a shared band, then the corrected Jaccard estimate, then the
   full sets. Already connected pairs are skipped. This resolves most near-duplicate groups, regardless of size.
4. To cover the remaining candidates, blocks that share a bucket and are not known to be connected are compared in
   the same way, in tiles of bounded size.
5. The groups are the connected components of the match graph.

Texts are shuffled once per block they are compared with, not once per pair or band. Only step 4 can scale
superlinearly, when many texts contain only frequent shingles yet fall below the similarity threshold with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.chunks import (
    Columns,
    map_chunks,
    map_partitions,
    small_batches,
    iter_text_chunks,
    text_or_empty,
)
from tillwise.llm.hyperminhash import SimilarityConfig, Sketch, estimate_jaccard
from tillwise.llm.near_buckets import find_candidate_buckets
from tillwise.llm.shared_keys import find_ids_with_shared_keys
from tillwise.operators.components import connected_components, relabel_by_min_node
from tillwise.operators.joins import lookup_join, measure_size_bytes, salted_join
from tillwise.runtime import materialize

# Target number of texts per block. Blocks hold fewer texts if their total shingle count exceeds BLOCK_SHINGLES.
BLOCK_TEXTS = 128
BLOCK_SHINGLES = 2**20

_ROWS_PER_BATCH = 10_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's integer ``id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Every match is verified on the full sets of hashed shingles; the probability of missing one is below
    ``MISS_RATE``. Null texts, texts without words and null ids match nothing and form their own components.
    Duplicate rows are all returned, with the same result. Different texts should not share an id, or their
    components will be merged. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    with small_batches(docs.sparkSession):
        return _compute_groups(texts, similarity, block_texts)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with the lowest id in each group from :func:`find_near_duplicate_groups`, unchanged."""
    groups = find_near_duplicate_groups(docs, similarity, id_col, text_col)
    duplicate_ids = (
        groups.filter("id <> component_id").select("id").distinct().toDF(id_col)
    )
    return docs.join(
        duplicate_ids.hint("shuffle_hash"),
        docs[id_col] == duplicate_ids[id_col],
        "left_anti",
    )


def _compute_groups(
    texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        shingle_sets, _, bands = zip(*similarity.sketches(chunk["text"]))
        return (
            chunk["id"],
            map(len, shingle_sets),
            map(xxhash.xxh3_128_digest, shingle_sets),
            bands,
        )

    sketches = materialize(
        map_chunks(
            texts,
            sketch_chunk,
            "id long, n_shingles long, digest binary, bands array<long>",
        )
    )
    is_matchable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    canonical_ids = materialize(
        sketches.filter(is_matchable).groupBy("digest").agg(F.min("id").alias("id"))
    )
    representatives = sketches.join(
        canonical_ids.hint("shuffle_hash"), ["digest", "id"]
    ).drop("digest")
    candidates, candidate_texts = _filter_candidates(
        materialize(representatives), texts, similarity
    )
    buckets = find_candidate_buckets(
        candidates, candidate_texts, similarity, block_texts
    )

    block_members = materialize(
        candidate_texts.join(
            _assign_blocks(buckets, block_texts).hint("shuffle_hash"), "id"
        )
    )
    intra_edges = materialize(
        _link_tiles(_build_intra_block_tiles(block_members), similarity)
    )
    cross_edges = _link_tiles(
        _build_cross_block_tiles(block_members, intra_edges, buckets), similarity
    )
    components = relabel_by_min_node(
        connected_components(
            intra_edges.union(cross_edges).select("id", "root").toDF("a", "b")
        )
    )

    labelled = canonical_ids.join(
        components.table.toDF("id", "component"), "id", "left"
    )
    digest_components = labelled.select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component_id = (
        F.when(is_matchable, F.col("component"))
        .otherwise(F.col("id"))
        .alias("component_id")
    )
    return salted_join(sketches.drop("bands"), digest_components, ["digest"]).select(
        "id", "n_shingles", component_id
    )


def _filter_candidates(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Filter both DataFrames to the texts that share a band, so that later steps avoid a full corpus scan."""
    candidate_ids = materialize(
        find_ids_with_shared_keys(
            sketches, "bands", sketches.count() * similarity.n_bands
        )
    )
    size_bytes = measure_size_bytes(candidate_ids)
    return [
        materialize(
            lookup_join(
                df,
                candidate_ids,
                "id",
                "left_semi",
                keys_like=sketches,
                size=size_bytes,
            )
        )
        for df in (sketches, texts)
    ]


def _assign_blocks(buckets: DataFrame, block_texts: int) -> DataFrame:
    """Assign each candidate to one of its anchor's blocks (``piece``), and replicate each anchor to all its blocks."""
    weight = F.greatest(F.max("n_shingles"), F.lit(BLOCK_SHINGLES // block_texts))
    aggs = [
        F.min(F.struct("rank", "anchor"))["anchor"].alias("anchor"),
        weight.alias("weight"),
    ]
    candidates = materialize(buckets.groupBy("id").agg(*aggs))
    members = candidates.filter("id <> anchor")
    # An anchor needs a block even if the rest of its bucket has other anchors, or it would never be compared with them.
    n_members = F.greatest(F.count_if(F.col("id") != F.col("anchor")), F.lit(1))
    n_blocks = F.least(F.ceil(F.sum("weight") / BLOCK_SHINGLES), n_members).alias(
        "n_pieces"
    )
    anchors = materialize(candidates.groupBy("anchor").agg(n_blocks))
    block_index = F.pmod(F.xxhash64("id"), "n_pieces")
    member_rows = lookup_join(members, anchors, "anchor", "inner").withColumn(
        "piece", block_index
    )
    anchor_rows = anchors.withColumn("id", F.col("anchor")).join(
        candidates.drop("anchor"), "id"
    )
    anchor_rows = anchor_rows.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
    )
    return member_rows.unionByName(anchor_rows).drop("n_pieces")


def _build_intra_block_tiles(block_members: DataFrame) -> DataFrame:
    """Build one self-join tile per block, with every text on both the build and probe sides."""
    flags = [F.lit(True).alias("hosts"), F.lit(True).alias("visits")]
    return block_members.select(
        F.array("anchor", "piece").alias("tile"),
        "id",
        F.col("id").alias("root"),
        *flags,
        "text",
    )


def _build_cross_block_tiles(
    block_members: DataFrame, intra_edges: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Build tiles for the candidate pairs that neither share a block nor are connected through their anchor.

    An anchor's members form two *sides*: those already connected to it, and the unmatched (``loose``) ones. A *cell*
    is the part of one side within one block. Each bucket pairs sides and then their cells, never individual texts.
    """
    anchor = F.col("tile")[0]
    block_index = F.col("tile")[1]
    side = F.struct(anchor.alias("anchor"), (F.col("root") != anchor).alias("loose"))
    cell_members = intra_edges.select(
        "id",
        "root",
        side.alias("side"),
        anchor.alias("anchor"),
        block_index.alias("piece"),
    ).distinct()
    join_keys = ["id", "anchor", "piece"]
    weight = F.sum("weight").over(Window.partitionBy("side", "piece")).alias("weight")
    cell = F.struct(weight, "side", "piece").alias("cell")
    cell_members = materialize(
        block_members.drop("text")
        .join(cell_members, join_keys)
        .select(*join_keys, "root", cell)
    )

    bucket_cells = materialize(
        buckets.join(cell_members, "id")
        .select("bucket", "cell.side", "cell")
        .distinct()
    )
    sides = bucket_cells.drop("cell").distinct()
    side_pairs = sides.join(sides.toDF("bucket", "other_side"), "bucket")
    pairs = side_pairs.filter(
        "side < other_side OR side = other_side AND side.loose"
    ).join(bucket_cells, ["bucket", "side"])
    pairs = pairs.join(
        bucket_cells.toDF("bucket", "other_side", "other"), ["bucket", "other_side"]
    )
    cross_block_pairs = pairs.filter(
        "side.anchor <> other_side.anchor OR cell.piece <> other.piece"
    )
    pair_cols = [
        F.greatest("cell", "other").alias("host"),
        F.least("cell", "other").alias("guest"),
    ]
    cell_pairs = materialize(cross_block_pairs.select(*pair_cols).distinct())

    # Send the smaller (probe) cell to the larger (build) cell, splitting the probes into tiles of about one block each.
    tile_counts = cell_pairs.groupBy("host").agg(
        F.ceil(F.sum("guest.weight") / BLOCK_SHINGLES).alias("n_shifts")
    )
    build_cells = tile_counts.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("n_shifts") - 1))
    )
    probe_cells = cell_pairs.join(tile_counts, "host").withColumn(
        "shift", F.pmod(F.xxhash64("guest"), "n_shifts")
    )
    tile = F.array(
        "host.side.anchor", "host.piece", F.col("host.side.loose").cast("long"), "shift"
    ).alias("tile")
    tile_cells = build_cells.select(
        tile, F.col("host").alias("cell"), F.lit(True).alias("hosts")
    )
    tile_cells = tile_cells.union(probe_cells.select(tile, "guest", F.lit(False)))
    tile_members = block_members.join(
        cell_members.join(tile_cells, "cell").hint("shuffle_hash"), join_keys
    )
    return tile_members.select(
        "tile", "id", "root", "hosts", (~F.col("hosts")).alias("visits"), "text"
    )


class _TileMember(NamedTuple):
    """A text in a tile. ``root`` identifies its known component, by the anchor or else the lowest id.

    ``hosts`` marks the build side of the comparison, and ``visits`` marks the probe side.
    """

    tile: list[int]
    id: int
    root: int
    hosts: bool
    visits: bool
    sketch: Sketch


def _link_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Match each tile's probe side against its build side, and return every member's updated ``root``."""

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[_TileMember]:
        for chunk in iter_text_chunks(batches):
            columns = [chunk[name].to_pylist() for name in _TileMember._fields[:-1]]
            yield from map(_TileMember, *columns, similarity.sketches(chunk["text"]))

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        groups = (
            list(tile)
            for _, tile in groupby(iter_members(batches), lambda member: member.tile)
        )
        rows = (
            (member.tile, member.id, root)
            for tile in groups
            for member, root in zip(tile, _find_component_roots(tile, similarity))
        )
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield list(zip(*batch))

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_partitions(
        partitioned, link_partition, "tile array<long>, id long, root long"
    )


def _find_component_roots(
    tile: Sequence[_TileMember], similarity: SimilarityConfig
) -> list[int]:
    roots = np.array([member.root for member in tile])
    build_mask = np.array([member.hosts for member in tile])
    shingle_sets, registers, bands = zip(*[member.sketch for member in tile])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    registers = np.stack(registers)
    bands = np.stack(bands)
    anchor = tile[0].tile[0]
    for probe in (i for i, member in enumerate(tile) if member.visits):
        build_mask[probe] = False
        candidates = np.flatnonzero(
            build_mask & (roots != roots[probe]) & (bands == bands[probe]).any(axis=1)
        )
        if not len(candidates) or not sizes[probe]:
            continue
        estimates, n_filled = estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        order = np.argsort(-estimates)
        for candidate in candidates[
            order[similarity.worth_verifying(estimates, n_filled)[order]]
        ]:
            if roots[candidate] != roots[probe] and similarity.verify(
                shingle_sets[probe], shingle_sets[candidate]
            ):
                new_root, old_root = sorted(
                    (roots[candidate], roots[probe]),
                    key=lambda root: (root != anchor, root),
                )
                roots[roots == old_root] = new_root
    return roots.tolist()
