"""Output table for streams that score customers as their purchases arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.summaries import to_features
from tillwise.sources.batches import KeyedTable


class ScoredTable:
    """A table of customer summaries, with features and scores computed as of ``scored_on``.

    Recency changes even without new purchases, so reads recompute scores from the summaries for the current
    ``as_of``. This allows a stream to be restarted with a later date.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        score: Callable[[DataFrame], DataFrame],
        as_of: date,
    ) -> None:
        self._score = score
        self._as_of = as_of
        self._summary_columns = template_df.columns
        self._table = KeyedTable(
            template_df.sparkSession, path, self._scored(template_df).schema
        )

    def upsert(self, summaries: DataFrame, batch: int) -> None:
        """Score and upsert summaries with the same columns as ``template_df``. Replayed batches are skipped."""
        self._table.upsert(self._scored(summaries), batch)

    def summaries_of(self, customers: DataFrame) -> DataFrame:
        """Return the stored summaries for ``customers``, which must be materialized."""
        return self._table.read_matching(customers).select(*self._summary_columns)

    def read(self) -> DataFrame:
        """Return every customer's summary, with features and score recomputed for ``as_of``."""
        return self._scored(self._table.read().select(*self._summary_columns))

    def _scored(self, summaries: DataFrame) -> DataFrame:
        return self._score(to_features(summaries, self._as_of)).withColumn(
            "scored_on", F.lit(self._as_of)
        )
