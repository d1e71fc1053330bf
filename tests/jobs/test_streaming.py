"""Streaming results match the batch results regardless of micro-batch boundaries, failures and restarts."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbgrid.sources.tables import TRIP_CHANGES, TRIPS, InputTable
from curbgrid.streaming import sinks
from curbgrid.streaming.od_counts import OdCounts
from curbgrid.streaming.sinks import RunningTotals, run_available_now
from curbgrid.streaming.tables import GoldStream, SilverStream
from curbgrid.streaming.zone_activity import PickupBursts, ZoneWindows, bursts_near
from tests.comparing import assert_same_rows, by_sql
from tests.frames import create_df


def simulate_file_arrivals(
    spark, table: InputTable, source_dir: str, landing_dir: Path
):
    """Write a table as three files in two deliveries, yielding a new streaming DataFrame after each."""
    arrow_table = pq.read_table(table.path(source_dir))
    table_dir = Path(table.path(str(landing_dir)))
    table_dir.mkdir(parents=True)
    for parts in ((0, 1), (2,)):
        for part in parts:
            pq.write_table(
                arrow_table.take(list(range(part, len(arrow_table), 3))),
                table_dir / f"{part}.parquet",
            )
        yield table.stream(spark, str(landing_dir), files_per_batch=1)


@pytest.fixture(params=["before", "after"])
def run_with_a_stop(request, monkeypatch):
    """Run a stream, inject a failure just before or after it writes its first totals, then restart it."""
    original_add = RunningTotals.add

    def failing_add(*args):
        if request.param == "after":
            original_add(*args)
        raise InterruptedError("stopped")

    def run(make_writer) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(RunningTotals, "add", failing_add)
            run_available_now(make_writer())
        run_available_now(make_writer())

    return run


def test_gold_stream_matches_batch_across_restarts(spark, town, town_zones, tmp_path):
    job = GoldStream(spark, str(tmp_path / "job"))
    for stream_df in simulate_file_arrivals(spark, TRIPS, town, tmp_path):
        run_available_now(job.writer(stream_df, town_zones))
    assert_same_rows(job.read(), by_sql("stream_gold_trips", town))


def test_silver_stream_deduplicates_across_restarts(spark, town, tmp_path):
    job = SilverStream(spark, str(tmp_path / "job"))
    for stream_df in simulate_file_arrivals(spark, TRIPS, town, tmp_path):
        run_available_now(job.writer(stream_df))
    assert_same_rows(job.read(), by_sql("stream_silver_dedup", town))
    assert "RocksDB" in (tmp_path / "job" / "progress" / "offsets" / "0").read_text()


@pytest.mark.parametrize(
    ("kind", "name"),
    [(ZoneWindows, "stream_zone_windows"), (PickupBursts, "stream_pickup_bursts")],
)
def test_late_rows_update_zone_activity(
    spark, town, town_zones, tmp_path, run_with_a_stop, kind, name
):
    job = kind(spark, str(tmp_path / "job"))
    for stream_df in simulate_file_arrivals(spark, TRIPS, town, tmp_path):
        run_with_a_stop(partial(job.writer, stream_df, town_zones))
    assert_same_rows(job.read(), by_sql(name, town))


def test_outlier_pickup_time_reopens_only_adjacent_bursts(spark):
    def create_bursts_df(*rows: tuple):
        parsed_rows = [
            (zone, *map(datetime.fromisoformat, bounds), name)
            for zone, *bounds, name in rows
        ]
        schema = "objectid bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, name string"
        return create_df(spark, parsed_rows, schema)

    incoming_df = create_bursts_df(
        (1, "1970-01-01", "1970-01-01", "far off"),
        (1, "2024-03-01", "2024-03-01", "new"),
    )
    stored_df = create_bursts_df(
        (1, "1970-01-01 00:10", "1970-01-01 00:10", "just after"),
        (1, "2024-01-20", "2024-01-21", "in between"),
        (1, "2024-02-01", "2024-02-29 23:50", "just before"),
        (2, "2024-03-01", "2024-03-01", "elsewhere"),
    )
    assert_same_rows(
        bursts_near(stored_df, incoming_df, 600).select("name"),
        [("just after",), ("just before",)],
    )


def test_changes_are_applied_exactly_once(
    spark, town, town_trips, town_zones, tmp_path, run_with_a_stop
):
    job = OdCounts(spark, str(tmp_path / "job"), town_zones)
    for stream_df in simulate_file_arrivals(spark, TRIP_CHANGES, town, tmp_path):
        job.create_if_absent(town_trips)
        run_with_a_stop(partial(job.writer, stream_df))
        job.compact()
    assert_same_rows(job.read(), by_sql("stream_od_from_changes", town))


def test_snapshots_limit_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 3)
    totals = RunningTotals(spark, str(tmp_path), {"key": "string"}, ["total"])
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 2)], [("a", -1)], [], [(None, 4)], [("b", 5)]]
    ):
        totals.add(batch_id, create_df(spark, rows, "key string, total bigint"))
    assert_same_rows(totals.read(), [("b", 7), (None, 4)])
    assert len({Path(path).parent for path in totals.read().inputFiles()}) == 2
