"""Jobs that combine segments and predicted spend for the dashboard, staff lookups and campaigns."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, CUTOFF, HORIZON_DAYS
from tillwise.functions.money import round_to_cents
from tillwise.operators import ltv
from tillwise.operators.boosting import TREES
from tillwise.operators.features import Period, select_period, compute_period_features
from tillwise.operators.joins import filter_by_keys
from tillwise.operators.ranking import top_n_per_group
from tillwise.operators.regression import LinearModel
from tillwise.operators.reports import (
    look_up_customer_profiles,
    select_customer_profiles,
    build_dashboard_panels,
    summarize_segment_spend,
    with_segments,
)
from tillwise.operators.segments import with_segment_name
from tillwise.plans.clustering import segment_customers
from tillwise.plans.inputs import feature_lines, load_centroids
from tillwise.plans.spend import predict_ltv
from tillwise.runtime import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_local_df,
)
from tillwise.sources.tables import (
    MODEL_METRICS,
    PREDICTIONS,
    REQUESTS,
    SEGMENTS,
    BEST_MODEL_PREDICTIONS,
    InputError,
)


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard panels from the stored segments, predictions and model metrics."""
    return build_dashboard_panels(
        SEGMENTS.read(spark, data_dir),
        PREDICTIONS.read(spark, data_dir, "predicted_ltv"),
        MODEL_METRICS.read(spark, data_dir),
    )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
) -> DataFrame:
    """Write the dashboard's input tables using the current segment model and the linear model; return its panels.

    This is a lightweight refresh between full runs: it fits neither clusters nor trees. It writes to the
    ``quick_refresh`` subdirectory to avoid overwriting the full run's outputs.
    """
    out_dir = f"{resolve_output_dir(spark, out_dir)}/quick_refresh"
    customers, model = _build_segments_and_model(spark, data_dir, cutoff, end)
    training = ltv.build_labelled_rows(customers).select(*ltv.TRAINING_COLUMNS)

    def write_metrics() -> DataFrame:
        evaluations = ltv.compare_models(training, [ltv.LINEAR])
        return MODEL_METRICS.write(
            create_local_df(spark, evaluations, MODEL_METRICS.schema), out_dir
        )

    run_concurrently(
        spark,
        partial(SEGMENTS.write, customers.select(*SEGMENTS.types), out_dir),
        partial(PREDICTIONS.write, model.score(training), out_dir),
        write_metrics,
    )
    return dashboard_panels(spark, out_dir)


def look_up_customers(
    spark: SparkSession,
    results_dir: str,
    *,
    customer_ids: list[str] | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Look up customers in the stored segments and predictions without recomputing either.

    Pass either ``customer_ids``, applied as a filter to both scans, or ``requests_dir``, the directory of a
    lookup request table. Customers without a stored prediction are omitted.
    """
    if (customer_ids is None) == (requests_dir is None):
        raise InputError("Give either customer ids or the folder of a request table")
    predictions = BEST_MODEL_PREDICTIONS.read(spark, results_dir)
    segments = SEGMENTS.read(spark, results_dir, "customer_id", "segment_name")
    if customer_ids is not None:
        key_type = predictions.schema["customer_id"].dataType
        id_filter = F.col("customer_id").isin(
            [F.lit(customer_id).try_cast(key_type) for customer_id in customer_ids]
        )
        matched = with_segments(
            predictions.filter(id_filter), segments.filter(id_filter)
        )
        return select_customer_profiles(matched, "model").orderBy("customer_id")
    requests = REQUESTS.read(spark, requests_dir, "request_id", "customer_id")
    matched = with_segments(
        *[filter_by_keys(df, requests, "customer_id") for df in (predictions, segments)]
    )
    return look_up_customer_profiles(requests, materialize(matched), "model")


def store_and_look_up_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    trees: int = TREES,
) -> DataFrame:
    """Run ``segment_customers`` and ``predict_ltv``, then look up the requested customers in their outputs."""
    out_dir = resolve_output_dir(spark, out_dir)
    cutoff = as_of - timedelta(days=HORIZON_DAYS)
    run_concurrently(
        spark,
        partial(segment_customers, spark, data_dir, out_dir=out_dir, as_of=as_of),
        partial(
            predict_ltv,
            spark,
            data_dir,
            out_dir=out_dir,
            cutoff=cutoff,
            end=as_of,
            trees=trees,
        ),
    )
    return look_up_customers(spark, out_dir, requests_dir=data_dir)


def customer_lookup(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Return each requested customer's segment, recency, frequency and predicted spend.

    The segment is based on the full history; the other values are as of the cutoff.
    """
    customers, model = _build_segments_and_model(spark, data_dir, cutoff, end)
    requests = REQUESTS.read(spark, data_dir, "request_id", "customer_id")
    return look_up_customer_profiles(
        requests, model.score(ltv.build_labelled_rows(customers))
    )


def segment_value_report(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Aggregate predicted spend, actual spend and prediction error by segment."""
    customers, model = _build_segments_and_model(spark, data_dir, cutoff, end)
    return summarize_segment_spend(model.score(ltv.build_labelled_rows(customers)))


def top_customers_per_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    count: int = 100,
) -> DataFrame:
    """Build a campaign list of the top ``count`` customers per segment by predicted spend after ``end``."""
    customers, model = _build_segments_and_model(
        spark, data_dir, cutoff, end, current=ltv.history_period(end)
    )
    scored = model.score(select_period(customers, "current"))
    order_by = [round_to_cents("predicted_ltv").desc(), "customer_id"]
    top_customers = top_n_per_group(
        scored, "segment_name", order_by, count, "list_rank"
    )
    return top_customers.select(
        "segment_name", "list_rank", "customer_id", "predicted_ltv"
    )


def _build_segments_and_model(
    spark: SparkSession, data_dir: str, cutoff: date, end: date, **more: Period
) -> tuple[DataFrame, LinearModel]:
    """Return customers with their segment and per-period features, and the linear model, from one aggregation."""
    periods = {"lifetime": Period(end), **ltv.training_periods(cutoff, end), **more}
    customers = materialize(
        compute_period_features(feature_lines(spark, data_dir), **periods)
    )
    clustered = load_centroids(spark, data_dir).assign(
        select_period(customers, "lifetime")
    )
    return with_segment_name(clustered), ltv.fit_spend_model(
        ltv.build_labelled_rows(customers)
    )
