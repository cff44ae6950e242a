"""Parquet tables and JSON reports in a data directory, with their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources import files

log = logging.getLogger(__name__)

# Customer and article IDs may be numeric or strings depending on the shop, so they keep their stored type.
KEY_COLUMNS = ("customer_id", "article_id")


class InputError(ValueError):
    """Raised when an input is missing, incomplete or lacks a required column."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise an ``InputError`` listing all missing required columns, if any."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise InputError(f"{source} lacks the required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet``.

    ``schema`` lists the columns that readers rely on; a stored table may have more. ``aliases`` maps
    alternative column names to their names in ``schema``.
    """

    name: str
    schema: str
    aliases: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def types(self) -> dict[str, str]:
        """Map each declared column to its type."""
        return dict(column.split() for column in self.schema.split(","))

    def keyed_by(self, key_type: str) -> str:
        """Return the schema with the type of ``customer_id`` set to ``key_type``."""
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**self.types, "customer_id": key_type}.items()
        )

    def path(self, base_dir: str) -> str:
        """Return the table's path under ``base_dir``."""
        return f"{base_dir}/{self.name}.parquet"

    def existing_path(self, spark: SparkSession, base_dir: str) -> str:
        """Return the table's path, raising ``InputError`` if it does not exist."""
        path = self.path(base_dir)
        if not files.exists(spark, path):
            raise InputError(f"The {self.name} table is missing: nothing at {path}")
        return path

    def read(
        self,
        spark: SparkSession,
        base_dir: str,
        *columns: str,
        through: date | None = None,
    ) -> DataFrame:
        """Read the given columns (all declared columns by default), validating that they exist.

        If the table is partitioned by month, partitions that start after ``through`` are pruned.
        """
        path = self.existing_path(spark, base_dir)
        if files.exists(spark, f"{path}/_temporary") and not files.is_write_complete(
            spark, path
        ):
            raise InputError(f"The {self.name} table at {path} is only half written")
        df = spark.read.parquet(path)
        for alias, name in self.aliases.items():
            if name not in df.columns:
                df = df.withColumnRenamed(alias, name)
        if through and "month_start" in df.columns:
            df = df.where(F.col("month_start") <= through)
        selected_columns = columns or list(self.types)
        stored_types = dict(df.dtypes)
        require_columns(stored_types, selected_columns, path)
        return df.select(
            *[self._as_declared(name, stored_types[name]) for name in selected_columns]
        )

    def write(self, df: DataFrame, base_dir: str) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the written files."""
        require_columns(df.columns, self.types, f"The new {self.name} table")
        files.overwrite_writer(df).parquet(self.path(base_dir))
        log.info("Wrote %s", self.path(base_dir))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(base_dir))

    def _as_declared(self, name: str, stored_type: str) -> Column | str:
        if name in KEY_COLUMNS or stored_type == self.types[name]:
            return name
        return F.col(name).cast(self.types[name]).alias(name)


@dataclass(frozen=True)
class Report:
    """A small dataset, such as metrics or coefficients, stored as JSON Lines in ``<name>.json``."""

    name: str
    schema: str

    def path(self, base_dir: str) -> str:
        """Return the report's path under ``base_dir``."""
        return f"{base_dir}/{self.name}.json"

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the report with its declared schema; a malformed record fails the job."""
        path = self.path(base_dir)
        if not (files.is_write_complete(spark, path) or files.is_file(spark, path)):
            raise InputError(
                f"The {self.name} report is missing or only half written at {path}"
            )
        return spark.read.json(path, schema=self.schema, mode="FAILFAST")

    def write(self, df: DataFrame, base_dir: str) -> DataFrame:
        """Overwrite the report, log its contents and return a DataFrame backed by the written files."""
        files.overwrite_writer(df.coalesce(1)).json(
            self.path(base_dir), ignoreNullFields=False
        )
        stored_df = self.read(df.sparkSession, base_dir)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Wrote %s\n%s",
                self.path(base_dir),
                stored_df.toPandas().to_string(index=False),
            )
        return stored_df


_PURCHASE_LINE_SCHEMA = (
    "customer_id bigint, article_id string, price double, purchase_date date, category string, "
    "sales_channel_id int"
)
_SPEND_FEATURES_SCHEMA = (
    "recency int, frequency bigint, monetary double, category_diversity bigint"
)

PURCHASES = Table(
    "purchase_lines", _PURCHASE_LINE_SCHEMA, aliases={"date": "purchase_date"}
)
FEED = Table(
    "purchase_feed", f"event_id bigint, sent_at timestamp_ntz, {_PURCHASE_LINE_SCHEMA}"
)
RAW_PURCHASES = Table(
    "raw_purchases",
    "export_file string, t_dat string, customer_id string, article_id string, price string, "
    "sales_channel_id string",
)
ARTICLES = Table("articles", "article_id string, product_group_name string")
CUSTOMERS = Table(
    "customer_list", "customer_id bigint, age int, club_member_status string"
)
ARCHETYPES = Table("customer_archetypes", "customer_id bigint, archetype string")
REQUESTS = Table(
    "lookup_requests",
    "request_id bigint, customer_id bigint, requested_at timestamp_ntz",
)
CENTROIDS = Table(
    "segment_centroids",
    "cluster_id bigint, recency double, frequency double, monetary double, category_diversity double, "
    "avg_transaction_value double, recency_scale double, frequency_scale double, monetary_scale double, "
    "category_diversity_scale double, avg_transaction_value_scale double",
)
ORDERS = Table("orders", "o_orderkey bigint, o_custkey bigint, o_orderdate date")
ORDER_LINES = Table(
    "lineitem", "l_orderkey bigint, l_partkey bigint, l_extendedprice double"
)
PRODUCTS = Table("part", "p_partkey bigint, p_type string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>, label int")

QUARANTINE = Table("rejected_purchases", f"{RAW_PURCHASES.schema}, reason string")
SEGMENTS = Table(
    "customer_segments",
    f"customer_id bigint, {_SPEND_FEATURES_SCHEMA}, avg_transaction_value double, cluster bigint, segment_name string",
)
PREDICTIONS = Table(
    "ltv_predictions",
    f"customer_id bigint, {_SPEND_FEATURES_SCHEMA}, future_spend double, predicted_ltv double",
)
BEST_MODEL_PREDICTIONS = Table(PREDICTIONS.name, f"{PREDICTIONS.schema}, model string")
SCORES = Table(
    "ltv_scores", f"customer_id bigint, {_SPEND_FEATURES_SCHEMA}, predicted_ltv double"
)
EXPERIMENT_ARMS = Table(
    "experiment_arms",
    "customer_id bigint, cluster bigint, segment_name string, treated boolean",
)

LOAD_SUMMARY = Report(
    "load_summary",
    "n_lines bigint, first_date date, last_date date, n_customers bigint, n_rejected bigint",
)
RFM_AUDIT = Report(
    "rfm_audit",
    "n_lines bigint, n_ignored bigint, n_customers bigint, recency_total bigint, frequency_total bigint, "
    "monetary_total double, n_mismatched bigint, passed boolean",
)
SEGMENT_QUALITY = Report(
    "segment_quality", "n_sampled bigint, n_clusters bigint, silhouette double"
)
SEGMENT_PROFILES = Report(
    "segment_profiles",
    "cluster bigint, segment_name string, spend_rank int, n_customers bigint, share double, recency double, "
    "frequency double, monetary double, category_diversity double, avg_transaction_value double",
)
METHOD_COMPARISON = Report(
    "segmentation_comparison",
    "method string, n_groups bigint, noise_share double, silhouette double, adjusted_rand double",
)
MODEL_METRICS = Report(
    "ltv_metrics",
    "model string, n_train bigint, n_test bigint, rmse double, r2 double, is_best boolean",
)
SPEND_MODEL = Report(
    "ltv_linear_model", "term string, coefficient double, effect_per_deviation double"
)
CHURN_QUALITY = Report("churn_quality", "n_test bigint, area_under_roc double")
ARCHETYPE_QUALITY = Report("archetype_quality", "n_test bigint, accuracy double")
