"""Resumable nightly pipeline that builds the segment and prediction tables from the raw exports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import AS_OF, HORIZON_DAYS, SEED
from tillwise.operators.boosting import TREES
from tillwise.operators.ltv import TRAINING_COLUMNS
from tillwise.operators.reports import with_segments
from tillwise.operators.rfm import get_last_purchase_date
from tillwise.plans.audits import validated_rfm
from tillwise.plans.clustering import SEGMENT_COUNT, segment_customers
from tillwise.plans.ingest import ingest_raw_exports
from tillwise.plans.spend import predict_ltv
from tillwise.runtime import resolve_output_dir
from tillwise.sources import files, tables
from tillwise.sources.exports import (
    ARTICLE_EXPORT,
    CUSTOMER_EXPORT,
    PURCHASE_EXPORT,
    resolve_export_path,
)

log = logging.getLogger(__name__)

STAGE_OUTPUTS = {
    "ingest": (
        tables.PURCHASES,
        tables.CUSTOMERS,
        tables.QUARANTINE,
        tables.LOAD_SUMMARY,
    ),
    "validate": (tables.RFM_AUDIT,),
    "segment": (tables.SEGMENTS, tables.SEGMENT_PROFILES, tables.SEGMENT_QUALITY),
    "predict": (tables.PREDICTIONS, tables.MODEL_METRICS),
}


def nightly_run(
    spark: SparkSession,
    raw_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date | None = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    trees: int = TREES,
    text_ids: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Ingest, validate, segment and predict, in that order; return the predictions with their segments.

    Each stage reads the outputs of upstream stages, and a failed validation aborts the run before training.
    A rerun on the same ``out_dir`` skips stages that completed with the same input files and settings, and
    reruns the rest. The spend models use the last ``horizon_days`` up to ``as_of`` as their label window.
    If ``as_of`` is None, the latest ingested purchase date is used.
    """
    out_dir = resolve_output_dir(spark, out_dir)

    def run_stage(
        name: str,
        job: Callable[..., DataFrame],
        input_dir: str,
        fingerprint: str,
        **settings: Any,
    ) -> None:
        outputs = [output.path(out_dir) for output in STAGE_OUTPUTS[name]]
        marker_path = f"{out_dir}/_stages/{name}"
        success_marker = f"finished on {fingerprint} with {settings}"
        if _is_step_complete(spark, marker_path, success_marker, outputs):
            log.info("Skipping the finished stage %s", name)
            return
        files.write_text(spark, marker_path, "started")
        job(spark, input_dir, out_dir=out_dir, **settings)
        files.write_text(spark, marker_path, success_marker)

    exports = [
        resolve_export_path(spark, raw_dir, name)
        for name in (PURCHASE_EXPORT, ARTICLE_EXPORT, CUSTOMER_EXPORT)
    ]
    raw_fingerprint = files.compute_fingerprint(spark, exports)
    run_stage(
        "ingest",
        ingest_raw_exports,
        raw_dir,
        raw_fingerprint,
        text_ids=text_ids,
        multiline=multiline,
    )
    purchases_fingerprint = files.compute_fingerprint(
        spark, [tables.PURCHASES.path(out_dir)]
    )
    as_of = as_of or get_last_purchase_date(tables.PURCHASES.read(spark, out_dir))
    cutoff = as_of - timedelta(days=horizon_days)
    run_stage("validate", validated_rfm, out_dir, purchases_fingerprint, as_of=as_of)
    run_stage(
        "segment",
        segment_customers,
        out_dir,
        purchases_fingerprint,
        as_of=as_of,
        k=k,
        seed=seed,
    )
    run_stage(
        "predict",
        predict_ltv,
        out_dir,
        purchases_fingerprint,
        cutoff=cutoff,
        end=as_of,
        seed=seed,
        trees=trees,
    )

    results = with_segments(
        tables.PREDICTIONS.read(spark, out_dir), tables.SEGMENTS.read(spark, out_dir)
    )
    return results.select(*TRAINING_COLUMNS, "segment_name", "predicted_ltv")


def _is_step_complete(
    spark: SparkSession, note: str, receipt: str, outputs: Sequence[str]
) -> bool:
    return files.read_text(spark, note) == receipt and all(
        files.is_write_complete(spark, path) for path in outputs
    )
