"""Row-level reconciliation of two tables, and an RFM audit built on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import nearly_equal, total
from tillwise.operators.ranking import top_n_per_group
from tillwise.runtime import create_local_df

EXAMPLES_PER_CHECK = 5

# Independent RFM implementation that shares no expressions with the library. Null customer IDs are kept.
_RFM_RECOMPUTE_SQL = """
    SELECT customer_id,
           min(unix_date(:as_of) - unix_date(purchase_date)) AS recency,
           sum(1) AS frequency,
           sum(nanvl(nvl(price, 0D), 0D)) AS monetary
    FROM {lines}
    GROUP BY customer_id
"""


class MismatchError(RuntimeError):
    """Raised when two computations that must match produce different results."""


class Reconciliation:
    """Compare two tables, each with one row per key, using a full outer join.

    The checks are ``left_only``, ``right_only`` and one per compared column. Columns in ``exact`` must be
    equal; those in ``tolerant`` may differ by floating-point summation error.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        exact: Sequence[str],
        tolerant: Sequence[str] = (),
    ) -> None:
        self._key = key
        self._tolerant = tolerant
        self._columns = [*exact, *tolerant]
        values = F.struct(*self._columns)
        self.aligned = left.select(key, values.alias("left")).join(
            right.select(key, values.alias("right")), key, "full_outer"
        )

    def checks(self) -> dict[str, Column]:
        """Return each check's failure condition on the joined rows; null where the check doesn't apply."""
        left, right = F.col("left"), F.col("right")
        failure_conditions = {
            "left_only": F.when(left.isNotNull(), right.isNull()),
            "right_only": F.when(right.isNotNull(), left.isNull()),
        }
        for name in self._columns:
            is_equal = nearly_equal if name in self._tolerant else Column.eqNullSafe
            failure_conditions[name] = F.when(
                left.isNotNull() & right.isNotNull(), ~is_equal(left[name], right[name])
            )
        return failure_conditions

    def summary(self) -> DataFrame:
        """Count the compared and mismatched rows for each check."""
        counts = [
            F.struct(
                F.lit(name).alias("check_name"),
                F.count(is_mismatch).alias("n_compared"),
                F.count_if(is_mismatch).alias("n_mismatched"),
            )
            for name, is_mismatch in self.checks().items()
        ]
        checks = self.aligned.agg(F.array(*counts).alias("checks")).select(
            F.inline("checks")
        )
        return checks.withColumn("passed", F.col("n_mismatched") == 0)

    def examples(self, count: int = EXAMPLES_PER_CHECK) -> DataFrame:
        """Return the ``count`` lowest failing keys per check. Unmatched rows report the last compared column."""
        check_results = []
        for name, is_mismatch in self.checks().items():
            value_col = name if name in self._columns else self._columns[-1]
            values = [
                F.col(side)[value_col].alias(f"{side}_value")
                for side in ("left", "right")
            ]
            check_results.append(
                F.struct(
                    F.lit(name).alias("check_name"), is_mismatch.alias("fails"), *values
                )
            )
        mismatches = self.aligned.select(
            self._key, F.inline(F.array(*check_results))
        ).where("fails")
        top_mismatches = top_n_per_group(
            mismatches, "check_name", [self._key], count, "example"
        )
        return top_mismatches.select(
            "check_name", self._key, "left_value", "right_value"
        )


def compare_rfm(left: DataFrame, right: DataFrame) -> Reconciliation:
    """Reconcile two RFM tables: recency and frequency must match exactly, monetary within a tolerance."""
    return Reconciliation(
        left,
        right,
        "customer_id",
        exact=["recency", "frequency"],
        tolerant=["monetary"],
    )


def audit_rfm(rfm_table: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Validate an RFM table against values recomputed from ``lines`` and return a one-row report.

    Raises :class:`MismatchError`, with the mismatch count and example rows, if any customer differs.
    """
    spark = lines.sparkSession
    recomputed = spark.sql(_RFM_RECOMPUTE_SQL, args={"as_of": as_of}, lines=lines)
    comparison = compare_rfm(rfm_table, recomputed)
    is_anonymous = F.col("customer_id").isNull() & F.col("left").isNull()
    report = comparison.aligned.agg(
        F.sum("right.frequency").alias("n_lines"),
        F.sum(F.when(is_anonymous, F.col("right.frequency"))).alias("n_ignored"),
        F.count("left").alias("n_customers"),
        F.sum("left.recency").alias("recency_total"),
        F.sum("left.frequency").alias("frequency_total"),
        total("left.monetary").alias("monetary_total"),
        F.count_if(~is_anonymous & F.greatest(*comparison.checks().values())).alias(
            "n_mismatched"
        ),
    )
    report = report.fillna(0).withColumn("passed", F.col("n_mismatched") == 0)
    report_row = report.first()
    if not report_row.passed:
        examples = (
            compare_rfm(rfm_table, recomputed.dropna(subset=["customer_id"]))
            .examples()
            .toPandas()
        )
        raise MismatchError(
            f"{report_row.n_mismatched} customers differ from the recount, for example:\n"
            f"{examples.to_string(index=False)}"
        )
    return create_local_df(spark, [report_row], report.schema)
