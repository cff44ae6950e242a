"""Equal-frequency (quantile) binning, with exact splits computed from all rows of a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwise.operators.ranking import with_row_index, with_preceding_weight
from tillwise.runtime import materialize


def fit_bins(df: DataFrame, columns: Sequence[str], max_bins: int) -> Bucketizer:
    """Fit up to ``max_bins`` bins for each finite double column of a non-empty table, output as ``<column>_bin``.

    Splits are midpoints between adjacent values, matching the candidate splits of an MLlib tree without sampling.
    Distinct values are ranked on the executors, and only those adjacent to a split are collected to the driver.
    """
    sort_cols = ["column", "value"]
    value_counts = materialize(
        df.select(F.posexplode(F.array(*columns)).alias(*sort_cols))
        .groupBy(*sort_cols)
        .count()
    )
    indexed, _ = with_row_index(value_counts, sort_cols)
    ranked, total_count = with_preceding_weight(indexed, sort_cols, "count")
    n_rows = total_count // len(columns)
    quantile_index = F.expr(
        f"({max_bins} * (2 * (before % {n_rows}) + count) - 1) div {2 * n_rows}"
    ).alias("quantiles_passed")
    spans = ranked.groupBy("column", quantile_index).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    spans = sorted(spans.collect())
    starts_per_column = [
        _find_bin_starts([span for span in spans if span.column == i], max_bins)
        for i in range(len(columns))
    ]
    boundary_positions = {
        position
        for starts in starts_per_column
        for start in starts
        for position in (start - 1, start)
    }
    boundary_values = dict(
        indexed.filter(F.col("position").isin(boundary_positions))
        .select("position", "value")
        .collect()
    )
    return Bucketizer(
        splitsArray=[
            _to_bucketizer_splits(
                [
                    (boundary_values[start - 1] + boundary_values[start]) / 2
                    for start in starts
                ]
            )
            for starts in starts_per_column
        ],
        inputCols=list(columns),
        outputCols=[f"{column}_bin" for column in columns],
        handleInvalid="keep",
    )


def _find_bin_starts(spans: Sequence[Row], max_bins: int) -> list[int]:
    """Return the start position of every bin except the first.

    A span groups the values whose middle row falls in the same quantile interval. Quantiles covered by a frequent
    value are reassigned to the following values, one each.
    """
    min_position = spans[0].first
    max_position = spans[-1].last
    if max_position - min_position < max_bins:
        return list(range(min_position + 1, max_position + 1))
    starts = []
    for span in spans:
        starts += range(max(span.first, min_position + 1), span.last + 1)[
            : span.quantiles_passed - len(starts)
        ]
    return starts


def _to_bucketizer_splits(boundaries: Sequence[float]) -> list[float]:
    """Build right-inclusive splits to match decision trees. Bucketizer requires two bins even for a constant column."""
    return [
        -math.inf,
        *sorted(
            {math.nextafter(boundary, math.inf) for boundary in boundaries or [0.0]}
        ),
        math.inf,
    ]
