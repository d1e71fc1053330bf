"""Ingestion, merge, backfill and rezoning jobs produce correct tables and are idempotent."""

import datetime
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curbgrid.layers import map_export
from curbgrid.plans import (
    backfill,
    changes,
    gold,
    intake,
    place_store,
    releases,
    silver,
)
from curbgrid.sources.tables import TRIP_CHANGES, TRIP_CSV_LINES, TRIPS, ZONE_FILES
from curbgrid.sources.versions import VersionedDirectory
from curbgrid.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, by_sql
from tests.frames import get_physical_plan
from tests.town import (
    EAST,
    NORTH,
    NOWHERE,
    change,
    create_changes_df,
    make_trip,
    create_trips_df,
)


def test_csv_ingestion_is_idempotent(spark, town, warehouse):
    lines_df = TRIP_CSV_LINES.read(spark, town)
    for batch_df in (lines_df.where("file_name = '0.csv'"), lines_df, lines_df):
        intake.ingest_trip_lines(warehouse, batch_df)
    status_by_id = dict(
        zip(
            *by_sql("trip_csv_ingest", town).select([0, 1]).to_pydict().values(),
            strict=True,
        )
    )
    valid_ids = [
        (line_id,) for line_id, status in status_by_id.items() if status == "ok"
    ]
    rows_with_status = [(*row, status_by_id[row.line_id]) for row in lines_df.collect()]
    assert_same_rows(
        warehouse.read(intake.CSV_TRIPS_TABLE).select("line_id"), valid_ids
    )
    assert_same_rows(
        warehouse.read(intake.CSV_QUARANTINE_TABLE),
        [row for row in rows_with_status if row[-1] in ("field_count", "bad_value")],
    )


def test_union_of_accepted_and_quarantined_trips_equals_input(town_trips, warehouse):
    intake.store_validated(warehouse, town_trips.limit(3))
    intake.store_validated(warehouse, town_trips)
    accepted_df, quarantined_df = map(
        warehouse.read, (intake.ACCEPTED_TABLE, intake.QUARANTINE_TABLE)
    )
    assert_same_rows(
        accepted_df.union(quarantined_df.drop(*intake.TRIP_RULES)), town_trips
    )


def test_merge_handles_out_of_order_and_replayed_changes(
    spark, town, town_trips, town_zones, tmp_path
):
    changes_df = TRIP_CHANGES.read(spark, town)
    expected = by_sql("gold_changes_merge", town)
    table = changes.mergeable_gold(str(tmp_path), town_zones)
    table.create_if_absent(town_trips)
    table.merge(changes_df.where("change_id >= 200"))
    table.compact()
    table.merge(changes_df.where("change_id % 2 = 0"))
    table.merge(changes_df)
    table.create_if_absent(town_trips.limit(1))
    assert_same_rows(table.read(), expected)
    table.compact()
    assert "Join" not in get_physical_plan(table.read())
    assert_same_rows(table.read(), expected)


def test_late_update_scans_only_affected_trip_id_ranges(spark, tmp_path):
    table = changes.MergedTable(
        spark, str(tmp_path), lambda df: df.select("trip_id", "change_id")
    )
    table.create_if_absent(spark.range(10_000).toDF("trip_id"))
    table.merge(
        create_changes_df(
            spark, [change(n, "update", make_trip(n)) for n in (5, 9_990, 9_995)]
        )
    )
    removed_df, _ = table.effect_of(1)
    assert_same_rows(removed_df, [(5, None), (9_990, None), (9_995, None)])
    for low, high in ((5, 5), (9_990, 9_995)):
        assert (
            f"And(GreaterThanOrEqual(trip_id,{low}),LessThanOrEqual(trip_id,{high}))"
            in get_physical_plan(removed_df)
        )


def test_merge_is_atomic_and_delete_supersedes_older_changes(spark, tmp_path):
    def open_table(fail: bool) -> changes.MergedTable:
        check = F.assert_true(F.col("trip_id") > 99 * fail, "stopped").isNull()
        return changes.MergedTable(
            spark,
            str(tmp_path),
            lambda df: df.where(check).select("trip_id", "change_id"),
        )

    changes_df = create_changes_df(
        spark, [change(5, "delete", {"trip_id": 1}), change(6, "insert", make_trip(3))]
    )
    table = open_table(fail=False)
    table.create_if_absent(
        create_trips_df(spark, [make_trip(1), make_trip(1), make_trip(2)])
    )
    with pytest.raises(PySparkException, match="stopped"):
        open_table(fail=True).merge(changes_df)
    assert_same_rows(table.read(), [(1, None), (1, None), (2, None)])
    table.merge(changes_df)
    table.merge(create_changes_df(spark, [change(4, "update", make_trip(1))]))
    assert_same_rows(table.read(), [(2, None), (3, 6)])


def test_backfill_resumes_and_rebuilds_only_affected_partitions(
    spark, town_zones, warehouse, monkeypatch
):
    monday, tuesday, wednesday = (
        datetime.datetime(2024, 1, day, 8) for day in (15, 16, 17)
    )
    rows = [
        make_trip(n, EAST, NORTH, pickup_time)
        for n, pickup_time in enumerate([None, monday, tuesday, wednesday])
    ]
    original_write = VersionedDirectory.write

    def fail_on_third_ledger_write(versions, *args, **kwargs):
        if versions.root.endswith("ledger") and len(versions.finished()) == 2:
            raise InterruptedError
        return original_write(versions, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedDirectory, "write", fail_on_third_ledger_write)
        backfill.DailyGold(warehouse, town_zones).backfill(
            create_trips_df(spark, rows), trips_per_build=1
        )
    table = backfill.DailyGold(warehouse, town_zones)
    assert table.backfill(create_trips_df(spark, rows)) == ["2024-01-16", "2024-01-17"]
    assert table.backfill(create_trips_df(spark, rows)) == []

    files_before = set(table.read().inputFiles())
    rows.append(make_trip(9, EAST, NORTH, monday))
    assert table.backfill(create_trips_df(spark, rows)) == ["2024-01-15"]
    rows[2] = make_trip(2, EAST, NOWHERE, tuesday)
    table.rebuild(create_trips_df(spark, rows), [tuesday.date()])
    replaced_partitions = {
        Path(path).parent.name for path in files_before - set(table.read().inputFiles())
    }
    assert replaced_partitions == {"pickup_date=2024-01-15", "pickup_date=2024-01-16"}

    expected = [
        (None, 1, 1, 2.0),
        (monday.date(), 2, 2, 4.0),
        (tuesday.date(), 1, 0, None),
        (wednesday.date(), 1, 1, 2.0),
    ]
    assert_same_rows(table.summary(), expected)
    uncataloged_warehouse = Warehouse.open(
        spark, f"{warehouse.database}_again", warehouse.root
    )
    assert_same_rows(
        backfill.DailyGold(uncataloged_warehouse, town_zones).summary(), expected
    )


def test_rezone_updates_gold_to_new_release(
    spark, town, town_trips, town_zones, warehouse
):
    warehouse.replace(
        gold.TABLE,
        gold.gold_rows(silver.slim_trips(town_trips), town_zones.index("zone")),
    )
    releases_df = releases.union_releases(
        town_zones.features, ZONE_FILES.read(spark, town)
    )
    releases.rezone(warehouse, town_trips, releases.index_releases(releases_df))
    assert_same_rows(warehouse.read(gold.TABLE), by_sql("medallion_full_run", town))


def test_identical_releases_rezone_no_trips(spark, town, town_trips, town_zones):
    old_df = releases.union_releases(
        town_zones.features, ZONE_FILES.read(spark, town)
    ).where("NOT is_new")
    releases_df = old_df.union(old_df.withColumn("is_new", F.lit(True)))
    assert releases.find_rezoned_trip_ends(
        town_trips, releases.index_releases(releases_df)
    ).isEmpty()
    assert {row.status for row in releases.compare_releases(releases_df).collect()} == {
        "same"
    }


def test_bounding_box_filter_can_skip_most_files(spark, city, warehouse, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", 32)
    trips_df = TRIPS.read(spark, city)
    bbox = place_store.DOWNTOWN
    stored_df = place_store.store_clustered_trips(warehouse, trips_df)
    assert_same_rows(stored_df, trips_df)
    assert "GreaterThanOrEqual(pickup_longitude,-73.77)" in get_physical_plan(
        place_store.filter_by_pickup_window(stored_df, bbox)
    )

    row_groups = [
        pq.read_metadata(path).row_group(0) for path in stored_df.inputFiles()
    ]
    coordinate_stats = [
        (group.column(6).statistics, group.column(7).statistics) for group in row_groups
    ]
    skippable = [
        x.has_min_max
        and y.has_min_max
        and (
            x.max < bbox.west
            or x.min > bbox.east
            or y.max < bbox.south
            or y.min > bbox.north
        )
        for x, y in coordinate_stats
    ]
    assert sum(skippable) >= len(row_groups) / 2
    assert max(group.num_rows for group in row_groups) < 2 * trips_df.count() / len(
        row_groups
    )


def test_map_export_round_trips_and_replaces_previous_export(
    spark, town, town_trips, town_zones, tmp_path
):
    first_path = map_export.export_map(
        town_trips.limit(1), town_zones, str(tmp_path), bytes_per_file=500
    )
    second_path = map_export.export_map(town_trips, town_zones, str(tmp_path))
    assert (
        len(list(Path(first_path).glob("part-*")))
        > 1
        == len(list(Path(second_path).glob("[!._]*")))
    )

    geometries = {row.objectid: row.geometry for row in town_zones.features.collect()}
    counts = {
        row["objectid"]: row for row in by_sql("trips_per_zone", town).to_pylist()
    }
    exported = map_export.read_map(spark, str(tmp_path)).collect()
    assert sorted(row.objectid for row in exported) == list(range(1, 9))
    for objectid, pickups, dropoffs, line in exported:
        properties = {
            name: counts[objectid][name]
            for name in ("objectid", "zone", "pickups", "dropoffs")
        }
        geometry = {
            "type": geometries[objectid].type,
            "coordinates": json.loads(geometries[objectid].coordinates),
        }
        assert json.loads(line) == {
            "type": "Feature",
            "properties": properties,
            "geometry": geometry,
        }
        assert (pickups, dropoffs) == (properties["pickups"], properties["dropoffs"])


def test_directories_read_stay_bounded_after_many_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "MERGES_PER_SNAPSHOT", 2)
    table = changes.MergedTable(
        spark, str(tmp_path), lambda df: df.select("trip_id", "change_id")
    )
    table.create_if_absent(create_trips_df(spark, [make_trip(0), make_trip(9)]))
    for change_id in range(1, 6):
        table.merge(
            create_changes_df(
                spark, [change(change_id, "update", make_trip(change_id % 3))]
            )
        )
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3
    assert_same_rows(table.read(), [(0, 3), (1, 4), (2, 5), (9, None)])
    assert [df.collect() for df in table.effect_of(5)] == [[(2, 2)], [(2, 5)]]


def test_interrupted_backfill_keeps_completed_dates_with_default_settings(
    spark, town_zones, warehouse, monkeypatch
):
    trips_df = create_trips_df(
        spark,
        [make_trip(day, at=datetime.datetime(2024, 1, day)) for day in range(1, 6)],
    )
    original_write = VersionedDirectory.write

    def fail_on_second_build(versions, *args, **kwargs):
        if versions.finished():
            raise InterruptedError
        return original_write(versions, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedDirectory, "write", fail_on_second_build)
        backfill.DailyGold(warehouse, town_zones).backfill(trips_df)
    assert backfill.DailyGold(warehouse, town_zones).backfill(trips_df) == [
        f"2024-01-0{n}" for n in (3, 4, 5)
    ]
