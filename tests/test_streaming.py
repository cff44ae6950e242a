"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, failures and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tests import shop
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    index_by_customer,
    count_validated_records,
    query,
    session_settings,
)
from tillwise.plans.inputs_sql import (
    ALL_LINES_CTES,
    SEGMENT_FEATURES,
    features,
    nearest,
)
from tillwise.sources.batches import AppendOnlyTable, KeyedTable
from tillwise.sources.tables import ARTICLES, CENTROIDS, FEED, PURCHASES, InputError
from tillwise.streaming.daily_spend import stream_segment_daily_spend
from tillwise.streaming.daily_spend_sql import STREAM_SEGMENT_DAILY_SPEND
from tillwise.streaming.exports import stream_exports_to_segments, stream_ingest_exports
from tillwise.streaming.lapses import stream_lapses
from tillwise.streaming.lapses_sql import STREAM_LAPSES
from tillwise.streaming.live_customers import (
    stream_ltv_scores,
    stream_rfm,
    stream_segments,
)
from tillwise.streaming.live_customers_sql import (
    STREAM_LTV_SCORES,
    STREAM_RFM,
    STREAM_SEGMENTS,
)
from tillwise.streaming.online_kmeans import stream_online_kmeans
from tillwise.streaming.runner import deduplicate_within_arrow_batches

HEADER = "t_dat,customer_id,article_id,price,sales_channel_id\n"


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions: each opens its own state store, which dominates the runtime of a small stream."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that fails a job after its next write under ``path_fragment``, before Spark commits the batch."""
    original_append = AppendOnlyTable.append

    def run_with_failure(job, path_fragment):
        def append_then_fail(table, df, batch):
            original_append(table, df, batch)
            if path_fragment in table.path(batch):
                raise InterruptedError("simulated stop")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated stop"
        ):
            patch.setattr(AppendOnlyTable, "append", append_then_fail)
            job()

    return run_with_failure


def write_feed_file(input_dir, events):
    """Add a file to the feed atomically by writing to a hidden path and renaming it."""
    feed_dir = Path(FEED.path(input_dir))
    shop.write_rows(feed_dir / "_incoming", FEED, events)
    (feed_dir / "_incoming").rename(
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    )


@pytest.fixture
def batched_dir(tmp_path):
    """Write the edge-case dataset with its out-of-order feed split across two overlapping files."""
    tables = shop.generate_edge_case_tables()
    events = tables.pop(FEED)
    input_dir = shop.write(tmp_path / "data", tables)
    write_feed_file(input_dir, events[:400])
    write_feed_file(input_dir, events[300:])
    return input_dir


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (stream_rfm, STREAM_RFM),
        (stream_segments, STREAM_SEGMENTS),
        (stream_ltv_scores, STREAM_LTV_SCORES),
        (stream_segment_daily_spend, STREAM_SEGMENT_DAILY_SPEND),
        (stream_lapses, STREAM_LAPSES),
    ],
    ids=["rfm", "segments", "scores", "daily spend", "lapses"],
)
def test_micro_batches_match_batch_result_after_crash_recovery(
    spark, batched_dir, out_dir, crashing, job, sql
):
    def run_stream():
        return job(spark, batched_dir, out_dir=out_dir, files_per_batch=1)

    crashing(run_stream, "/changes/")
    assert_matches_sql(run_stream(), sql, batched_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [(stream_segments, STREAM_SEGMENTS), (stream_ltv_scores, STREAM_LTV_SCORES)],
    ids=["segments", "scores"],
)
def test_restart_with_later_as_of_date_updates_all_customers(
    spark, odd_dir, out_dir, job, sql
):
    job(spark, odd_dir, out_dir=out_dir, as_of=date(2020, 10, 1))
    assert_matches_sql(job(spark, odd_dir, out_dir=out_dir), sql, odd_dir)


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_batch_with_edge_case_events_updates_state_once_per_customer(
    spark, tmp_path, monkeypatch, broadcast_threshold
):
    update_counts = []
    original_stop = StreamingQuery.stop

    def record_updates_and_stop(stream):
        state_operators = [
            operator
            for progress in stream.recentProgress
            for operator in progress.stateOperators
        ]
        update_counts.extend(
            operator.numRowsUpdated
            for operator in state_operators
            if operator.operatorName == "stateStoreSave"
        )
        original_stop(stream)

    monkeypatch.setattr(StreamingQuery, "stop", record_updates_and_stop)
    history = [
        shop.line(1, "2020-09-01"),
        shop.line(3, "2020-09-01"),
        shop.line(None, "2020-09-01"),
    ]
    events = [
        *[shop.make_event(1, "2020-12-14", 1, "2020-12-14")] * 2,
        shop.make_event(2, "2020-12-14", 1, "2020-12-14", shop.NAN, ""),
        shop.make_event(3, "2020-12-15", 2, "2020-12-15", None, None),
        shop.make_event(4, "2020-12-15", None, "2020-12-15"),
    ]
    centroids = shop.make_spend_centroids({4: 0.0, 9: 20.0})
    input_dir = shop.write(
        tmp_path, {PURCHASES: history, FEED: events, CENTROIDS: centroids}
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        assert_rows_equal(
            stream_segments(spark, input_dir),
            [(1, 1, 3, 20.0, 2, 10.0, 9), (2, 0, 1, 0.0, 0, 0.0, 4)],
        )
    assert sum(update_counts) == 2


def test_late_events_are_quarantined_exactly_once(spark, odd_dir, out_dir):
    stream_segment_daily_spend(spark, odd_dir, out_dir=out_dir)
    late_event_ids = {
        (event_id,)
        for event_id, sent_at, *_, day, _, _ in shop.generate_edge_case_tables()[FEED]
        if (sent_at.date() - day).days > 7
    }
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/live_daily_spend/late_events").select(
            "event_id"
        ),
        late_event_ids,
    )


def test_lapse_alerts_are_raised_on_inactivity_and_closed_or_retracted_by_events(
    spark, tmp_path, out_dir
):
    input_dir = shop.write(
        tmp_path / "data",
        {PURCHASES: [shop.line(1, "2020-08-01"), shop.line(2, "2020-09-01")]},
    )

    def process_events(as_of, *events):
        write_feed_file(input_dir, events)
        return stream_lapses(spark, input_dir, out_dir=out_dir, as_of=as_of).drop(
            "last_date"
        )

    assert_rows_equal(
        process_events(date(2020, 11, 1)), [(1, date(2020, 10, 24), None)]
    )
    assert_rows_equal(
        process_events(
            date(2020, 12, 1), shop.make_event(1, "2020-11-20 10:00", 1, "2020-11-20")
        ),
        [(1, date(2020, 10, 24), date(2020, 11, 20)), (2, date(2020, 11, 24), None)],
    )
    assert_rows_equal(
        process_events(
            date(2020, 12, 1), shop.make_event(2, "2020-12-01 10:00", 1, "2020-10-01")
        ),
        [(2, date(2020, 11, 24), None)],
    )


def test_online_kmeans_updates_centroids_and_batch_replay_is_idempotent(
    spark, tmp_path, out_dir, crashing
):
    centroids = shop.make_spend_centroids({4: 12.0, 9: 100.0})
    history = [shop.line(customer_id, "2020-09-22", 10.0) for customer_id in (1, 2, 3)]
    input_dir = shop.write(
        tmp_path / "data", {PURCHASES: history, CENTROIDS: centroids}
    )

    def write_purchase_event(event_id, customer, price):
        write_feed_file(
            input_dir,
            [shop.make_event(event_id, "2020-12-15", customer, "2020-12-15", price)],
        )

    def run_stream():
        centroids_df = stream_online_kmeans(spark, input_dir, out_dir=out_dir)
        return centroids_df.select("cluster", "monetary", "n_customers", "drift")

    write_feed_file(input_dir, [])
    assert_rows_equal(run_stream(), [(4, 12.0, 3, 0.0), (9, 100.0, 0, 0.0)])
    write_purchase_event(1, customer=1, price=30.0)
    assert_rows_equal(run_stream(), [(4, 22.0, 3, 10.0), (9, 100.0, 0, 0.0)])
    write_purchase_event(2, customer=1, price=40.0)
    crashing(run_stream, "/versions/")
    write_purchase_event(3, customer=8, price=25.0)
    crashing(run_stream, "/members/")
    assert_rows_equal(run_stream(), [(4, 17.0, 3, 5.0), (9, 80.0, 1, 20.0)])
    with pytest.raises(InputError, match="measures recency to 2020-12-15"):
        stream_online_kmeans(spark, input_dir, out_dir=out_dir, as_of=date(2021, 3, 1))


def test_centroid_drift_matches_shift_in_cluster_means(spark, batched_dir, out_dir):
    centroids_df = stream_online_kmeans(
        spark, batched_dir, out_dir=out_dir, files_per_batch=1
    )

    members_df = KeyedTable(
        spark, f"{out_dir}/live_model/members", "customer_id bigint, cluster bigint"
    ).read()
    current_features = index_by_customer(
        query(
            f"WITH {ALL_LINES_CTES}" + features("all_lines", "DATE '2020-12-15'"),
            batched_dir,
        )
    )
    clusters = current_features[list(SEGMENT_FEATURES)].groupby(
        index_by_customer(members_df).cluster[current_features.index]
    )
    initial_members = query(
        f"WITH {ALL_LINES_CTES}" + nearest(features("lines", "DATE '2020-12-15'")),
        batched_dir,
    )
    initial_centroids = query("FROM segment_centroids", batched_dir).set_index(
        "cluster_id"
    )[list(SEGMENT_FEATURES)]
    offsets = initial_centroids - initial_members.groupby("cluster")[
        list(SEGMENT_FEATURES)
    ].mean().combine_first(initial_centroids)
    shifted_centroids = [
        (
            int(cluster_id),
            *(group.mean() + offsets.loc[cluster_id]).tolist(),
            len(group),
        )
        for cluster_id, group in clusters
    ]
    empty_clusters = [
        (cluster_id, *initial_centroids.loc[cluster_id].tolist(), 0)
        for cluster_id in (12, 99)
    ]
    assert_rows_equal(centroids_df.drop("drift"), [*shifted_centroids, *empty_clusters])


def test_exports_are_ingested_exactly_once_after_crash_recovery(
    spark, tmp_path, out_dir, crashing
):
    input_dir = shop.write(
        tmp_path / "data", {ARTICLES: [("01", "Tops"), ("02", "Hats"), ("02", None)]}
    )
    landing_dir = tmp_path / "landing"
    (landing_dir / "may").mkdir(parents=True)

    def run_stream():
        return stream_ingest_exports(
            spark, input_dir, landing_dir=str(landing_dir), out_dir=out_dir
        )

    # The corrupt records are synthetic test data.
    (landing_dir / "april +1%.csv").write_text(
        f"{HEADER}2020-04-01,1,01,2.5,1\n{HEADER}2020-04-03,,02,1,\n"
    )
    crashing(run_stream, "/quarantine/")
    (landing_dir / "may" / "a.csv").write_text(f"{HEADER}2020-05-01,1,1,,2\n")
    (landing_dir / "may" / "b.csv").write_text(f"{HEADER}2020-05-09,1,01,-4,2\n")
    (landing_dir / "june.csv").write_text(
        f"{HEADER}2020-06-31,1,01,1,1\n2020-06-30,1,01,9,99,1\n"
    )
    # Simulate a file moved into the landing directory, which keeps its old modification time.
    os.utime(landing_dir / "june.csv", (1e9, 1e9))
    assert_rows_equal(
        run_stream(),
        [
            ("april +1%.csv", 1, 3, 1, 4.5, date(2020, 4, 1), date(2020, 4, 3)),
            ("may", 0, 2, 1, -4.0, date(2020, 5, 1), date(2020, 5, 9)),
            ("june.csv", 2, 0, 0, 0.0, None, None),
        ],
    )


def test_exports_update_customers_with_string_ids_exactly_once_after_crash_recovery(
    spark, tmp_path, out_dir, crashing
):
    articles = [("01", "Tops"), ("02", "Hats"), ("02", None)]
    input_dir = shop.write(
        tmp_path / "data",
        {ARTICLES: articles, CENTROIDS: shop.make_spend_centroids({4: 2.0, 9: 10.0})},
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream():
        return stream_exports_to_segments(
            spark, input_dir, landing_dir=str(landing_dir), out_dir=out_dir
        )

    # The corrupt record is synthetic test data.
    (landing_dir / "a.csv").write_text(
        f"{HEADER}2020-06-01,ann,01,4,1\n2020-06-30,Ann,01,,1\nsoon,ann,01,1,1\n"
    )
    assert_rows_equal(
        run_stream().select("cluster", "lapsed_on"),
        [(4, date(2020, 8, 24)), (4, date(2020, 9, 22))],
    )
    (landing_dir / "a.csv").write_text(HEADER)
    (landing_dir / "b.csv").write_text(
        f"{HEADER}2020-07-01,ann,02,2.5,1\n2020-07-01,,01,1,1\n"
    )
    crashing(run_stream, "/changes/")
    assert_rows_equal(
        run_stream(),
        [
            ("ann", 83, 3, 9.0, 2, 3.0, 9, None),
            ("Ann", 84, 1, 0.0, 1, 0.0, 4, date(2020, 9, 22)),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/live_shop/quarantine").select("t_dat", "reason"),
        [("soon", "bad_date")],
    )


def test_custom_export_schema_requires_header_option(spark, odd_dir, tmp_path):
    header = "till,price,sales_channel_id,article_id,customer_id,t_dat"
    (tmp_path / "a.csv").write_text(f"{header}\nB,2.5,1,0001,7,2020-04-01\n")
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        stream_ingest_exports(spark, odd_dir, landing_dir=str(tmp_path))
    totals_df = stream_ingest_exports(
        spark, odd_dir, landing_dir=str(tmp_path), header=header
    )
    assert_rows_equal(
        totals_df, [("a.csv", 0, 1, 0, 2.5, date(2020, 4, 1), date(2020, 4, 1))]
    )


def test_records_are_parsed_once_and_multiline_records_are_not_split(
    spark, odd_dir, tmp_path, monkeypatch
):
    parsed_count = count_validated_records(
        spark, monkeypatch, "tillwise.streaming.exports"
    )
    (tmp_path / "a.csv").write_text(
        f'{HEADER}2020-04-01,7,"00\n01",2.5,1\nsoon,7,0001,1,1\n'
    )
    totals_df = stream_ingest_exports(
        spark, odd_dir, landing_dir=str(tmp_path), multiline=True
    )
    assert_rows_equal(
        totals_df, [("a.csv", 1, 1, 1, 2.5, date(2020, 4, 1), date(2020, 4, 1))]
    )
    assert parsed_count.value == 2
    with pytest.raises(StreamingQueryException, match="pass --multiline"):
        stream_ingest_exports(spark, odd_dir, landing_dir=str(tmp_path))


def test_running_stream_processes_new_files(spark, tmp_path, out_dir):
    input_dir = str(tmp_path / "data")
    write_feed_file(input_dir, [shop.make_event(1, "2020-12-01", 7, "2020-12-01")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_rfm, spark, input_dir, out_dir=out_dir, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for stream in spark.streams.active:
            stream.processAllAvailable()
            write_feed_file(
                input_dir, [shop.make_event(2, "2020-12-05", 7, "2020-12-05")]
            )
            # Wait twice: the first call may return based on a directory listing that began before the file arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
            stream.stop()
    assert_rows_equal(future.result(), [(7, date(2020, 12, 5), 10, 2, 20.0)])


def test_missing_feed_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="purchase_feed table is missing"):
        stream_rfm(spark, str(tmp_path))


def test_events_are_deduplicated_within_arrow_batches_before_shuffle(spark):
    events_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS event_id"
    )
    counts_df = (
        deduplicate_within_arrow_batches(events_df)
        .groupBy(F.col("event_id") < 0)
        .count()
    )
    assert dict(counts_df.collect()) == {False: 60_000, True: 9}


def test_stream_restores_session_config(spark, odd_dir):
    original_conf = spark.conf.getAll
    stream_rfm(spark, odd_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
