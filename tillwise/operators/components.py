"""Connected components of an undirected graph of (``a``, ``b``) edges, using iterative contraction on Spark.

Each pass labels every node with the minimum of itself and its neighbours, then merges nodes with the same label
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). With a random node ordering, each
pass removes a constant fraction of the nodes regardless of topology, so even a path graph converges in few passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_join, measure_size_bytes
from tillwise.runtime import materialize, materialize_as_parquet

# A star graph contracts in two passes with a fixed ordering, but only halves per pass if the ordering changes.
_PASSES_PER_ORDER = 2


@dataclass(frozen=True)
class ComponentLabels:
    """A materialized (``node``, ``component``) lookup table and its size in bytes, measured once for all joins."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, labels_df: DataFrame) -> ComponentLabels:
        """Materialize the labels and measure their size."""
        lookup_df = materialize(labels_df.toDF("node", "component"))
        return cls(lookup_df, measure_size_bytes(lookup_df))

    def relabel(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in ``columns`` with their component ids, leaving unlabelled nodes unchanged."""
        result_df = df
        for column in columns:
            joined_df = lookup_join(
                result_df,
                self.table.toDF(column, "_component"),
                column,
                keys_like=df,
                size=self.size,
            )
            result_df = joined_df.withColumn(
                column, F.coalesce("_component", column)
            ).select(*df.columns)
        return result_df


def connected_components(edges_df: DataFrame) -> ComponentLabels:
    """Label each node with its component's representative node. Nodes with only self-loops are omitted."""
    edges_df = materialize(edges_df.filter("a <> b").select("a", "b"))
    labels_by_pass: list[ComponentLabels] = []
    while not labels_by_pass or edges_df.count():
        labels_by_pass.append(
            ComponentLabels.of(
                _find_min_neighbours(
                    edges_df, order=len(labels_by_pass) // _PASSES_PER_ORDER
                )
            )
        )
        contracted_df = labels_by_pass[-1].relabel(edges_df, "a", "b").filter("a <> b")
        # A checkpoint would retain Spark's size estimate, which the joins cube on every pass until planning stalls.
        edges_df = materialize_as_parquet(
            contracted_df.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )
    labels = labels_by_pass.pop()
    for previous_labels in reversed(labels_by_pass):
        labels = ComponentLabels.of(labels.relabel(previous_labels.table, "component"))
    return labels


def relabel_by_min_node(labels: ComponentLabels) -> ComponentLabels:
    """Relabel each component with its minimum node id."""
    min_node_labels = ComponentLabels.of(
        labels.table.groupBy("component").agg(F.min("node"))
    )
    return ComponentLabels.of(min_node_labels.relabel(labels.table, "component"))


def _find_min_neighbours(edges_df: DataFrame, order: int) -> DataFrame:
    """Return the lowest-ranked node among each node and its neighbours.

    Order 0 ranks by id, since callers' edges mostly point to a low id. Later orders rank by a pseudorandom hash.
    """
    rank_a, rank_b = (
        F.xxhash64(F.lit(order), endpoint) if order else F.col(endpoint)
        for endpoint in "ab"
    )
    min_endpoint = F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b"))
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        min_endpoint.alias("first"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return endpoints_df.groupBy("node").agg(F.min_by("first", "rank"))
