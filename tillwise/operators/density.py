"""Exact grid-based DBSCAN clustering that avoids enumerating all pairs of neighbouring points.

Space is divided into cells whose diagonal equals the radius, so all points in a cell are neighbours (Gan and
Tao, "DBSCAN Revisited", 2015). A dense cell can then be resolved from its count and bounding box alone:

1. Distances are computed only for points that the bounding boxes cannot prove to be core. Each cell has
   fewer than ``min_neighbours`` such points, so this step is linear in the number of points.
2. Clusters are the connected components of the cells containing core points. One representative point per cell
   establishes most edges. Cell pairs that could still connect two components are subdivided until resolved.
3. Non-core points are assigned to the lowest-id cluster with a core point within the radius, if any.

A cell's id is its minimum point id, and that point is its representative (the ``witness`` field).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup_join
from tillwise.runtime import materialize, get_shuffle_partitions

# Subdividing a cell with at most this many points creates one cell per distinct point.
_SMALL_CELL_THRESHOLD = 32

# Relative tolerance on grid sizes, so floating-point error cannot move a point across a boundary.
_MARGIN = 1e-9


@dataclass(frozen=True)
class _Geometry:
    """Spatial expressions over point columns (arrays) and bounding box columns (``low``/``high`` structs).

    Columns are passed by name. In SQL templates, ``@`` is a placeholder for the axis index.
    """

    width: int
    radius: float

    @property
    def cell_side(self) -> float:
        return self.radius / math.sqrt(self.width) * (1 - _MARGIN)

    def grid(self, cell_side: float) -> Column:
        """Return the grid coordinates of ``point``, as doubles to avoid overflow at fine resolutions."""
        return self.per_axis(f"rint(point[@] / {cell_side!r}D - 0.5D) + 0D")

    def near(self, a: str, b: str) -> Column:
        """Check whether two points are within the radius of each other."""
        return self._within(f"{a}[@] - {b}[@]")

    def any_near(self, a: str, b: str) -> Column:
        """Check whether the minimum distance between two bounding boxes is within the radius."""
        return self._within(
            f"greatest({a}.low[@] - {b}.high[@], {b}.low[@] - {a}.high[@], 0D)"
        )

    def all_near(self, a: str, b: str) -> Column:
        """Check whether the maximum distance between two bounding boxes is within the radius."""
        return self._within(
            f"greatest({a}.high[@] - {b}.low[@], {b}.high[@] - {a}.low[@])"
        )

    def per_axis(self, template: str) -> Column:
        """Build an array column by evaluating a SQL template for each axis."""
        return F.expr(f"array({', '.join(self._spelled_out(template))})")

    def _within(self, diff_template: str) -> Column:
        sum_of_squares = " + ".join(self._spelled_out(f"pow({diff_template}, 2)"))
        return F.expr(f"sqrt({sum_of_squares}) <= {self.radius!r}D")

    def _spelled_out(self, template: str) -> list[str]:
        return [template.replace("@", str(axis)) for axis in range(self.width)]


def density_groups(
    df: DataFrame,
    columns: Sequence[str],
    radius: float,
    min_neighbours: int,
    key: str = "customer_id",
) -> DataFrame:
    """Assign a ``role`` (core, border or noise) and a ``group_id`` to each row of a materialized DataFrame.

    A core point has at least ``min_neighbours`` points within ``radius``, including itself. Transitively
    connected core points form a cluster, identified by their minimum ``key``.
    """
    geometry = _Geometry(len(columns), float(radius))
    input_df = df.select(key, F.array(*columns).cast("array<double>"), F.lit(0)).toDF(
        "id", "point", "cell"
    )
    cells_df, points_df = _subdivide_cells(
        input_df, geometry.grid(geometry.cell_side), geometry
    )
    points_df = materialize(points_df)
    adjacency_df = materialize(_find_adjacent_cells(cells_df, geometry))

    probes_df = materialize(
        _build_unresolved_probes(points_df, cells_df, adjacency_df, min_neighbours)
    )
    neighbour_counts_df = (
        _find_neighbours(points_df, probes_df, geometry).groupBy("asker").count()
    )
    non_core_df = materialize(
        neighbour_counts_df.filter(F.col("count") < min_neighbours)
        .select("asker")
        .toDF("id")
    )
    core_df = lookup_join(points_df, non_core_df, "id", "left_anti")
    labelled_core_df = lookup_join(
        core_df,
        _group_core_cells(core_df, non_core_df, adjacency_df, geometry),
        "cell",
        "inner",
        keys_like=points_df,
    )

    core_neighbours_df = _find_neighbours(
        labelled_core_df,
        materialize(probes_df.join(non_core_df.toDF("asker"), "asker", "left_semi")),
        geometry,
    )
    border_df = (
        core_neighbours_df.groupBy("asker")
        .agg(F.min("group_id"))
        .toDF("id", "group_id")
    )
    role = F.when(F.col("group_id").isNull(), "noise").otherwise("border")
    labelled_non_core_df = non_core_df.join(border_df, "id", "left").select(
        "id", role, "group_id"
    )
    return (
        labelled_core_df.select("id", F.lit("core"), "group_id")
        .union(labelled_non_core_df)
        .toDF(key, "role", "group_id")
    )


def _subdivide_cells(
    points_df: DataFrame, subcell_key: Column, geometry: _Geometry
) -> tuple[DataFrame, DataFrame]:
    """Split each cell by ``subcell_key``. Return the new cells with their ``parent``, and the reassigned points."""
    keyed_df = points_df.select(
        "id", "point", F.col("cell").alias("parent"), subcell_key.alias("part")
    )
    box_templates = {
        "low": "min(point[@])",
        "high": "max(point[@])",
        "witness": "min_by(point[@], id)",
    }
    box = F.struct(
        *[
            geometry.per_axis(template).alias(name)
            for name, template in box_templates.items()
        ]
    )
    aggregates = [
        F.min("id").alias("cell"),
        F.count("*").alias("size"),
        box.alias("box"),
    ]
    cells_df = materialize(keyed_df.groupBy("parent", "part").agg(*aggregates))
    reassigned_df = lookup_join(
        keyed_df, cells_df.drop("box"), ["parent", "part"], "inner"
    )
    return cells_df.drop("part"), reassigned_df.select("id", "point", "cell", "size")


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _find_adjacent_cells(cells_df: DataFrame, geometry: _Geometry) -> DataFrame:
    """Return the pairs of cells whose bounding boxes are within the radius of each other.

    Cells are joined through a coarser grid of blocks, sized so that only adjacent blocks need comparing.
    The number of cells per block is geometrically bounded, regardless of the number of points.
    """
    block_side = (geometry.radius + geometry.cell_side) * (1 + _MARGIN)
    block_coords = {
        f"axis_{axis}": F.floor(F.col("box.low")[axis] / block_side)
        for axis in range(geometry.width)
    }
    block_cells_df = materialize(
        cells_df.withColumns(block_coords).withColumn(
            "block", F.min("cell").over(Window.partitionBy(*block_coords))
        )
    )
    bounds = F.struct(
        geometry.per_axis("min(box.low[@])").alias("low"),
        geometry.per_axis("max(box.high[@])").alias("high"),
    )
    blocks_df = block_cells_df.groupBy(*block_coords, "block").agg(
        bounds.alias("bounds")
    )
    neighbour_coords_df = blocks_df.drop("bounds")
    for axis in block_coords:
        neighbour_coords_df = neighbour_coords_df.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    # Spark's size estimates ignore explode, so without the hint it might broadcast the larger side.
    block_pairs_df = neighbour_coords_df.join(
        blocks_df.toDF(*block_coords, "other_block", "bounds").hint("shuffle_hash"),
        list(block_coords),
    ).drop(*block_coords)

    block_cells_df = block_cells_df.select("block", "cell", "size", "box")
    # Repartition explicitly for parallelism: the table is small, but the downstream joins are expensive.
    repartitioned_df = block_cells_df.repartition(
        get_shuffle_partitions(cells_df.sparkSession), "cell"
    )
    candidates_df = lookup_join(
        repartitioned_df, materialize(block_pairs_df), "block", "inner"
    ).filter(geometry.any_near("box", "bounds"))
    pairs_df = lookup_join(
        candidates_df.drop("bounds"),
        _add_other_prefix(block_cells_df),
        "other_block",
        "inner",
        keys_like=_add_other_prefix(block_cells_df),
    )
    return pairs_df.filter(
        (F.col("cell") < F.col("other_cell")) & geometry.any_near("box", "other_box")
    ).select(
        "cell",
        "other_cell",
        "size",
        "other_size",
        geometry.all_near("box", "other_box").alias("all_near"),
        geometry.near("box.witness", "other_box.witness").alias("linked"),
    )


def _build_unresolved_probes(
    points_df: DataFrame,
    cells_df: DataFrame,
    adjacency_df: DataFrame,
    min_neighbours: int,
) -> DataFrame:
    """Return the points that bounding boxes alone cannot prove to be core, with one row per cell to search."""
    is_sparse = F.col("size") < min_neighbours
    neighbour_cells_df = (
        adjacency_df.select("cell", "size", "other_cell", "other_size", "all_near")
        .union(
            adjacency_df.select("other_cell", "other_size", "cell", "size", "all_near")
        )
        .union(cells_df.select("cell", "size", "cell", "size", F.lit(True)))
        .filter(is_sparse)
    )
    neighbour_lower_bound = F.sum(F.when(F.col("all_near"), F.col("other_size"))).over(
        Window.partitionBy("cell")
    )
    unresolved_df = neighbour_cells_df.withColumn(
        "certain", neighbour_lower_bound
    ).filter(F.col("certain") < min_neighbours)
    probes_df = points_df.filter(is_sparse).join(unresolved_df, "cell")
    return probes_df.select("id", "point", "other_cell").toDF("asker", "origin", "cell")


def _find_neighbours(
    points_df: DataFrame, probes_df: DataFrame, geometry: _Geometry
) -> DataFrame:
    return lookup_join(points_df, probes_df, "cell", "inner").filter(
        geometry.near("origin", "point")
    )


def _group_core_cells(
    core_df: DataFrame,
    non_core_df: DataFrame,
    adjacency_df: DataFrame,
    geometry: _Geometry,
) -> DataFrame:
    """Assign a ``group_id`` to each cell that contains core points."""
    pairs_df = adjacency_df.withColumns({"a": F.col("cell"), "b": F.col("other_cell")})
    confirmed_edges_df = (
        pairs_df.filter("linked")
        .join(non_core_df.toDF("a"), "a", "left_anti")
        .join(non_core_df.toDF("b"), "b", "left_anti")
    )
    initial_labels = connected_components(confirmed_edges_df)
    unresolved_df = (
        initial_labels.relabel(pairs_df, "a", "b")
        .filter("a <> b")
        .select("a", "b", "cell", "other_cell")
    )
    merged_labels = connected_components(
        _resolve_component_links(core_df, materialize(unresolved_df), geometry)
    )

    core_cells_df = (
        core_df.groupBy("cell")
        .agg(F.min("id").alias("lowest"))
        .withColumn("component", F.col("cell"))
    )
    core_cells_df = materialize(
        merged_labels.relabel(
            initial_labels.relabel(core_cells_df, "component"), "component"
        )
    )
    group_ids_df = core_cells_df.groupBy("component").agg(
        F.min("lowest").alias("group_id")
    )
    return materialize(
        lookup_join(core_cells_df, group_ids_df, "component").select("cell", "group_id")
    )


def _resolve_component_links(
    points_df: DataFrame, unresolved_df: DataFrame, geometry: _Geometry
) -> DataFrame:
    """Return the component pairs (``a``, ``b``) that have neighbouring points in their unresolved cells.

    The cell side is halved until every pair is linked or out of range. Pairs of single-point cells always
    resolve, which guarantees termination.
    """
    links_df = unresolved_df.select("a", "b").limit(0)
    cell_side = geometry.cell_side
    while not unresolved_df.isEmpty():
        cell_side /= 2
        unresolved_cells_df = unresolved_df.select(
            F.explode(F.array("cell", "other_cell")).alias("cell")
        ).distinct()
        subcell_key = F.when(
            F.col("size") <= _SMALL_CELL_THRESHOLD, F.col("point")
        ).otherwise(geometry.grid(cell_side))
        cells_df, points_df = _subdivide_cells(
            materialize(
                lookup_join(points_df, unresolved_cells_df, "cell", "left_semi")
            ),
            subcell_key,
            geometry,
        )
        pairs_df = unresolved_df.toDF("a", "b", "parent", "other_parent").join(
            cells_df, "parent"
        )
        pairs_df = pairs_df.join(_add_other_prefix(cells_df), "other_parent").filter(
            geometry.any_near("box", "other_box")
        )
        is_linked = geometry.near("box.witness", "other_box.witness").alias("linked")
        pairs_df = materialize(
            pairs_df.select("a", "b", "cell", "other_cell", is_linked)
        )
        new_links_df = pairs_df.filter("linked").select("a", "b").distinct()
        links_df = links_df.union(new_links_df)
        unresolved_df = pairs_df.drop("linked").join(
            new_links_df, ["a", "b"], "left_anti"
        )
    return links_df
