"""Compare streaming jobs with the batch SQL across micro-batches, failures and restarts."""

import os
import random
from collections import Counter
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotmend.plans import dispatch
from lotmend.queries import streams
from lotmend.sources.stored import read_stored_table
from lotmend.sources.tables import FolderTables
from lotmend.streaming import alerts, monitors, queue
from lotmend.streaming.base import read_stream
from tests.support import Stopped, assert_matches_sql, collect_multiset

JOBS = {
    monitors.LastMessages: (streams.stream_last_message, "table"),
    monitors.DistinctMessages: (streams.stream_drop_redeliveries, "table"),
    monitors.HourlyTraffic: (streams.stream_hourly_traffic, "table"),
    alerts.RejectionAlerts: (streams.stream_rejection_alerts, "alerts"),
    alerts.UnansweredResults: (streams.stream_unanswered_results, "overdue"),
    alerts.RetryBursts: (streams.stream_retry_bursts, "bursts"),
}


def write_shuffled_files(data_dir, landing_dir, files):
    """Split the history randomly across files so that every batch has late-arriving rows."""
    history = pq.read_table(f"{data_dir}/lot_history.parquet")
    shuffled_indices = random.Random(4).sample(range(len(history)), len(history))
    landing_dir.mkdir()
    for i in range(files):
        pq.write_table(
            history.take(shuffled_indices[i::files]), landing_dir / f"{i}.parquet"
        )
        os.utime(landing_dir / f"{i}.parquet", (10**9 + i, 10**9 + i))


def crash_after_batch_write(job, crash_batch_id):
    """Make the job fail after the given batch is written but before Spark commits it."""
    original_store = job.store

    def store_then_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == crash_batch_id:
            raise Stopped

    job.store = store_then_crash
    return job


@pytest.mark.parametrize(
    "kind",
    [monitors.DistinctMessages, alerts.UnansweredResults, alerts.RetryBursts],
    ids=lambda job_class: job_class.__name__,
)
def test_late_batch_rewrites_only_affected_weekly_partitions(
    spark, sample_dir, tmp_path, kind
):
    history, (query, table_name) = (
        pq.read_table(f"{sample_dir}/lot_history.parquet"),
        JOBS[kind],
    )
    event_time = pc.coalesce(pc.field("created_at"), datetime(2025, 1, 1))
    is_late = (event_time >= datetime(2025, 2, 6)) & (
        event_time < datetime(2025, 2, 10)
    )
    is_early = event_time < datetime(2025, 4, 3, 2)
    (tmp_path / "landing").mkdir()
    for batch_id, batch_filter in enumerate([is_early & ~is_late, ~is_early, is_late]):
        partitions_before = set(tmp_path.glob("job/*/*/division=*"))
        pq.write_table(
            history.filter(batch_filter), tmp_path / f"landing/{batch_id}.parquet"
        )
        kind(spark, f"{tmp_path}/job").run(read_stream(spark, f"{tmp_path}/landing"))
    rewritten = {
        path.name
        for path in set(tmp_path.glob("job/*/*/division=*")) - partitions_before
    }
    assert (
        1 <= len(rewritten) <= 2 and len({path.name for path in partitions_before}) > 20
    )
    result = read_stored_table(spark, tmp_path / "job" / table_name)
    assert_matches_sql(result.drop("digest"), query, sample_dir)


def test_running_job_publishes_after_each_batch(spark, awkward_dir, tmp_path):
    write_shuffled_files(awkward_dir, tmp_path / "landing", files=2)
    stream = read_stream(spark, str(tmp_path / "landing"), files_per_batch=1)
    streaming_query = alerts.RetryBursts(spark, f"{tmp_path}/job").start(
        stream, every="1 second"
    )
    try:
        streaming_query.processAllAvailable()
        bursts = read_stored_table(spark, tmp_path / "job/bursts")
        assert_matches_sql(bursts, streams.stream_retry_bursts, awkward_dir)
    finally:
        streaming_query.stop()


def test_queue_is_consumed_in_fifo_order_in_bounded_batches(
    spark, awkward_dir, tmp_path
):
    tables = FolderTables(spark, awkward_dir)
    landing_dir = tmp_path / "landing"
    requests = tables["contract_requests"]
    dispatchable = dispatch.get_dispatchable_contracts(
        tables["contracts"], tables["lots"], tables["deals"]
    )
    queue.enqueue(
        requests.filter("request_pos < 700"), str(landing_dir), ["request_pos"], files=8
    )
    queue.enqueue(
        requests.filter("request_pos >= 700"),
        str(landing_dir),
        ["request_pos"],
        files=4,
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in sorted(landing_dir.glob("[0-9]*.parquet"))
    ]
    stream = queue.read_queue(spark, str(landing_dir))

    def make_consumer():
        return queue.DispatchConsumer(spark, f"{tmp_path}/job", dispatchable)

    with pytest.raises(StreamingQueryException, match="Stopped"):
        crash_after_batch_write(make_consumer(), 1).run(stream)
    assert make_consumer().read().count() == sum(row_counts[:10])
    processed = make_consumer().run(stream)

    assert collect_multiset(processed.drop("batch_no")) == collect_multiset(
        dispatch.match_requests_to_lots(requests, dispatchable).drop("outcome")
    )
    batch_ids = [row.batch_no for row in processed.orderBy("request_pos").collect()]
    assert batch_ids == sorted(batch_ids)
    assert Counter(batch_ids) == {
        0: sum(row_counts[:5]),
        1: sum(row_counts[5:10]),
        2: sum(row_counts[10:]),
    }
    assert collect_multiset(make_consumer().run(stream)) == collect_multiset(processed)
