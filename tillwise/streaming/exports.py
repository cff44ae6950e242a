"""Streaming jobs that ingest CSV exports from a landing directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, HORIZON_DAYS
from tillwise.functions.money import total
from tillwise.operators.features import SEGMENT_FEATURES
from tillwise.operators.loading import (
    parse_valid_lines,
    build_catalogue,
    check_records,
    get_rejected_records,
    with_category,
)
from tillwise.operators.quality import date_range_aggregates
from tillwise.operators.summaries import merge_summaries, summarize
from tillwise.plans.inputs import load_centroids
from tillwise.runtime import materialize, resolve_output_dir, create_local_df
from tillwise.sources.batches import AppendOnlyTable
from tillwise.sources.exports import PURCHASE_FIELDS, parse_csv, select_purchase_records
from tillwise.sources.tables import ARTICLES, PURCHASES, QUARANTINE, require_columns
from tillwise.streaming.runner import run_stream, create_stream_reader
from tillwise.streaming.scored_table import ScoredTable

USUAL_HEADER = ",".join(PURCHASE_FIELDS)


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    out_dir: str | None = None,
    header: str = USUAL_HEADER,
    text_ids: bool = False,
    multiline: bool = False,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each purchase export in ``landing_dir`` exactly once, enriched with article categories.

    An export is a CSV file or a directory of part files. A file that doesn't match ``header`` fails the stream.
    Valid lines keep their export's name, and invalid records are quarantined with a reason. Returns one summary
    row per export, aggregated from the stored tables.
    """
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_exports"
    catalogue = build_catalogue(ARTICLES.read(spark, data_dir))
    line_schema = PURCHASES.keyed_by("string" if text_ids else "bigint")
    lines = AppendOnlyTable(
        spark, f"{job_dir}/purchase_lines", f"{line_schema}, export_file string"
    )
    quarantine = AppendOnlyTable(spark, f"{job_dir}/quarantine", QUARANTINE.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(get_rejected_records(batch_df), batch_id)
        lines.append(
            with_category(parse_valid_lines(batch_df, text_ids), catalogue), batch_id
        )

    records = _read_landing_stream(
        spark, landing_dir, header, multiline, files_per_batch
    )
    run_stream(check_records(records, text_ids), job_dir, process_batch, interval)
    return _aggregate_export_totals(lines.read(), quarantine.read())


def stream_exports_to_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = AS_OF,
    lapse_days: int = HORIZON_DAYS,
    header: str = USUAL_HEADER,
    multiline: bool = False,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's features, segment and lapse alert from exports in ``landing_dir``.

    This is the end-to-end job for a shop with string customer IDs and no stored history. The catalogue is read
    from ``data_dir``, as is the segment model unless ``model_dir`` is given. Each file is read once: valid lines
    are merged into the stored customer summaries, and invalid records are quarantined with a reason.
    """
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_shop"
    model = load_centroids(spark, model_dir or data_dir)
    catalogue = build_catalogue(ARTICLES.read(spark, data_dir))
    empty_summaries = summarize(
        create_local_df(spark, [], PURCHASES.keyed_by("string"))
    )
    table = ScoredTable(f"{job_dir}/table", empty_summaries, model.assign, as_of)
    quarantine = AppendOnlyTable(spark, f"{job_dir}/quarantine", QUARANTINE.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(get_rejected_records(batch_df), batch_id)
        batch_summaries = materialize(
            summarize(
                with_category(parse_valid_lines(batch_df, text_ids=True), catalogue)
            )
        )
        table.upsert(
            merge_summaries(batch_summaries, table.summaries_of(batch_summaries)),
            batch_id,
        )

    records = _read_landing_stream(
        spark, landing_dir, header, multiline, files_per_batch
    )
    run_stream(check_records(records, text_ids=True), job_dir, process_batch, interval)
    lapsed_on = F.when(
        F.col("recency") >= lapse_days, F.date_add("last_date", lapse_days)
    )
    return table.read().select(
        "customer_id", *SEGMENT_FEATURES, "cluster", lapsed_on.alias("lapsed_on")
    )


def _read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    header: str,
    multiline: bool,
    files_per_batch: int | None,
) -> DataFrame:
    fields = header.split(",")
    require_columns(fields, PURCHASE_FIELDS, "The declared header")
    parsed_df = parse_csv(
        create_stream_reader(spark, files_per_batch), landing_dir, fields, multiline
    )
    return select_purchase_records(parsed_df, landing_dir)


def _aggregate_export_totals(
    lines: DataFrame, rejected_records: DataFrame
) -> DataFrame:
    all_records = lines.unionByName(
        rejected_records.select("export_file", "reason"), allowMissingColumns=True
    )
    is_valid = F.col("reason").isNull()
    return all_records.groupBy("export_file").agg(
        F.count("reason").alias("n_rejected"),
        F.count_if(is_valid).alias("n_written"),
        F.count_if(is_valid & F.col("category").isNull()).alias("n_uncategorized"),
        total("price").alias("spend"),
        *date_range_aggregates(),
    )
