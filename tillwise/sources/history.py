"""The purchase table partitioned by month, so that jobs with a cutoff date can prune later partitions."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.sources import files
from tillwise.sources.tables import PURCHASES


class MonthlyHistory:
    """A data directory's purchase table, partitioned by ``month_start`` and sorted by date within each file.

    Jobs read it like any other purchase table. Lines appended from the feed keep their ``event_id``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = PURCHASES.schema
    ) -> None:
        self._spark = spark
        self._path = PURCHASES.path(folder)
        # Use a separate marker: some committers delete _SUCCESS during an append, making the history look missing.
        self._marker = f"{self._path}/_DIVIDED_BY_MONTH"
        self._schema = f"{schema}, event_id bigint, month_start date"

    def exists(self) -> bool:
        """Return whether the history has been fully written."""
        return files.exists(self._spark, self._marker)

    def overwrite(self, lines: DataFrame) -> None:
        """Overwrite the entire history."""
        files.overwrite_writer(_partition_by_month(lines)).parquet(
            self._path, partitionBy="month_start"
        )
        files.write_text(self._spark, self._marker, "")

    def append(self, events: DataFrame) -> None:
        """Deduplicate feed events and append those not yet in the history. Existing files are never modified.

        Events are checked against the history itself, so the next run completes an interrupted load.
        """
        months = [
            month
            for (month,) in events.select(month_start("purchase_date"))
            .distinct()
            .collect()
        ]
        existing = self.read().filter(
            F.col("month_start").isin(months) & F.col("event_id").isNotNull()
        )
        columns = existing.drop("month_start").columns
        new_events = (
            events.select(*columns)
            .distinct()
            .join(existing, "event_id", "left_anti")
            .select(*columns)
        )
        # A new attempt id avoids committing task files left behind by an interrupted load.
        writer = _partition_by_month(new_events).write.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        writer.parquet(self._path, mode="append", partitionBy="month_start")

    def read(self) -> DataFrame:
        """Read all lines with their month and, for those from the feed, their event id."""
        return self._spark.read.schema(self._schema).parquet(self._path)


def _partition_by_month(lines: DataFrame) -> DataFrame:
    # Rebalancing splits skewed months across tasks and coalesces small ones, so output files are evenly sized.
    return (
        lines.withColumn("month_start", month_start("purchase_date"))
        .hint("rebalance", "month_start")
        .sortWithinPartitions("month_start", "purchase_date")
    )
