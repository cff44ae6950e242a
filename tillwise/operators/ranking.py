"""Exact global row indices and ranks without a single-partition sort.

The table is range-partitioned and checkpointed, which keeps the partitions stable across task retries. Only the
partition sizes are collected; a row's global index is its partition's offset plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.literals import array_literal
from tillwise.runtime import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_NUMBER_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> tuple[DataFrame, int]:
    """Add a zero-based row index by ``order_by``, which must have no ties. Return the DataFrame and its row count."""
    local_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_NUMBER_BITS - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), output_col: local_index}
        )
    )
    offset, n_rows = _compute_partition_offsets(partitioned, F.count("*"))
    return (
        partitioned.withColumn(output_col, offset + F.col(output_col)).drop("_range"),
        n_rows,
    )


def with_preceding_weight(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight_col: str,
    output_col: str = "before",
) -> tuple[DataFrame, int]:
    """Add the exclusive running sum of the integer ``weight_col``. Return the DataFrame and the total weight."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    offset, total = _compute_partition_offsets(partitioned, F.sum(weight_col))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(
            output_col, offset + F.sum(weight_col).over(window) - F.col(weight_col)
        ).drop("_range"),
        total,
    )


def rank_bands(
    df: DataFrame, measures: Mapping[str, Column], bands: int
) -> dict[str, Column]:
    """For each non-null measure, return the expression ``1 + floor(bands * rows strictly below / rows)``.

    Only distinct values are ranked, so even a heavily skewed value takes one row. Only the lower bound of
    each band is collected, so ``df`` can be scored without a join.
    """
    unpivoted = F.posexplode(
        F.array(*[measure.cast("double") for measure in measures.values()])
    )
    value_counts = (
        df.select(unpivoted.alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    ranked, total = with_preceding_weight(value_counts, ["measure", "value"], "count")
    n_rows = max(total // len(measures), 1)
    band = F.expr(f"int(1 + {bands} * (before % {n_rows}) div {n_rows})").alias("band")
    lower_bounds = sorted(
        ranked.groupBy("measure", band).agg(F.min("value")).collect(), reverse=True
    )
    return {
        name: F.coalesce(
            *[
                F.when(measure >= bound, band)
                for i, band, bound in lower_bounds
                if i == index
            ],
            F.lit(1),
        )
        for index, (name, measure) in enumerate(measures.items())
    }


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit within each
    partition before the shuffle, so a skewed group is never sent in full to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def _compute_partition_offsets(
    partitioned: DataFrame, size_expr: Column
) -> tuple[Column, int]:
    sizes = dict(partitioned.groupBy("_range").agg(size_expr).collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    return F.get(array_literal(offsets, "bigint"), "_range"), offsets[-1]
