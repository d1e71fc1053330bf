"""Tests for lakehouse pipeline output, failure recovery and idempotency."""

import json
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from curbgrid import cli
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.plans import bronze, declared, exploration, gold, medallion, silver, tuned
from curbgrid.queries import discover_queries
from curbgrid.sources.feature_files import parse_collections, select_readable_files
from curbgrid.sources.files import encode_file_name
from curbgrid.sources.tables import TRIPS, ZONE_FILES, ZONES
from curbgrid.sources.warehouse import DATABASE_SETTING, ROOT_SETTING, Warehouse
from tests import town as made_up_town
from tests.comparing import assert_same_rows, by_sql
from tests.frames import create_df, get_physical_plan


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def count_versions(warehouse: Warehouse, *tables: str) -> list[int]:
    return [len(warehouse.versions(table).finished()) for table in tables]


def test_zone_files_are_written_unchanged_inside_landing_directory(
    spark, town, warehouse
):
    downloads = ZONE_FILES.read(spark, town)
    landing_dir = local(bronze.land_zone_files(warehouse, downloads))
    expected = {
        landing_dir / encode_file_name(name): body.encode()
        for name, body in downloads.collect()
    }
    assert {
        p: p.read_bytes() for p in local(warehouse.root).rglob("*") if p.is_file()
    } == expected
    assert landing_dir / "a.geojson" in expected


def test_new_load_overwrites_bronze_zones(spark, town, warehouse):
    downloads = ZONE_FILES.read(spark, town)
    bronze.load_zones(warehouse, downloads)
    bronze.load_zones(warehouse, downloads.where("file_name = 'none.geojson'"))
    assert_same_rows(warehouse.read(bronze.ZONES_TABLE), [("FeatureCollection", [])])


def test_bronze_trips_are_registered_once_as_external_table(
    spark, town, city, warehouse
):
    bronze.register_trips(warehouse, TRIPS.path(town))
    table = bronze.register_trips(warehouse, TRIPS.path(city))
    assert [local(path) for path in table.inputFiles()] == [Path(TRIPS.path(town))]
    assert (
        spark.catalog.getTable(warehouse.full_name(bronze.TRIPS_TABLE)).tableType
        == "EXTERNAL"
    )


def test_table_create_and_replace_are_atomic(spark, warehouse):
    failing = spark.range(10).selectExpr("IF(id < 9, id, raise_error('stopped')) AS id")
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.create_if_absent("numbers", lambda: failing)
    assert not warehouse.exists("numbers")
    assert warehouse.create_if_absent("numbers", lambda: spark.range(3)).count() == 3
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.replace("numbers", failing)
    assert warehouse.create_if_absent("numbers", lambda: spark.range(5)).count() == 3
    assert warehouse.replace("numbers", spark.range(5)).count() == 5
    assert warehouse.replace("numbers", spark.range(2).toDF("other")).columns == [
        "other"
    ]


def test_warehouse_root_supports_special_characters(spark, town, tmp_path):
    warehouse = Warehouse.open(
        spark, "odd_folder", str(tmp_path / "the city's lake 100%")
    )
    collections = bronze.load_zones(warehouse, ZONE_FILES.read(spark, town))
    assert_same_rows(
        silver.create_zones_table(warehouse, collections),
        by_sql("silver_zones_table", town),
    )


def test_medallion_run_resumes_after_interruption(spark, town, warehouse, monkeypatch):
    inputs = ZONE_FILES.path(town), TRIPS.path(town)
    output_tables = silver.ZONES_TABLE, silver.TRIPS_TABLE, medallion.GOLD_TABLE

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(silver, "store_trips", interrupt)
        medallion.run(warehouse, *inputs)
    assert count_versions(warehouse, *output_tables) == [1, 0, 0]

    expected = by_sql("medallion_full_run", town)
    assert_same_rows(medallion.run(warehouse, *inputs), expected)
    with_empty_catalog = Warehouse.open(
        spark, f"{warehouse.database}_again", warehouse.root
    )
    assert_same_rows(medallion.run(with_empty_catalog, *inputs), expected)
    assert count_versions(warehouse, *output_tables) == [1, 1, 1]


def test_declarative_refresh_does_not_duplicate_rows(
    spark, town, town_trips, warehouse, tmp_path
):
    town_trips.limit(5).write.parquet(str(tmp_path / "few"))
    declared.run(warehouse, ZONE_FILES.path(town), str(tmp_path / "few"))
    refreshed = declared.run(warehouse, ZONE_FILES.path(town), TRIPS.path(town))
    assert_same_rows(refreshed, by_sql("declared_pickup_gold", town))
    assert_same_rows(warehouse.read(declared.TRIPS_BRONZE), town_trips)


def test_wide_trips_drops_columns_case_insensitively(town_trips, setting):
    setting("spark.sql.caseSensitive", "true")
    renamed = town_trips.withColumnsRenamed(
        {"vendorid": "VendorID", "ratecodeid": "rateCodeId"}
    )
    assert (
        declared.wide_trips(renamed).columns == declared.wide_trips(town_trips).columns
    )


@pytest.mark.parametrize("tables", ["town", "city"])
def test_declarative_zones_preserve_geometry_as_json(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stored = declared.declared_zones_silver(spark, data_dir)
    features = map(
        json.loads, by_sql("downloaded_features", data_dir)["feature"].to_pylist()
    )
    expected = [json.dumps(feature["geometry"], sort_keys=True) for feature in features]
    actual = [
        json.dumps(json.loads(row.json_geometry or "null"), sort_keys=True)
        for row in stored.collect()
    ]
    assert sorted(actual) == sorted(expected)
    assert_same_rows(
        stored.drop("json_geometry"), by_sql("silver_zones_table", data_dir)
    )


def test_exploration_reports_metrics_and_builds_gold(spark, town, warehouse):
    result = exploration.run(warehouse, ZONE_FILES.path(town), TRIPS.path(town))
    assert_same_rows(
        warehouse.read(exploration.GOLD_TABLE), by_sql("medallion_full_run", town)
    )
    assert_same_rows(
        spark.table(exploration.ZONES_VIEW), by_sql("silver_zones_table", town)
    )
    west = spark.table(exploration.MEASURES_VIEW).where("zone = 'West'").first()
    assert (west.area, west.length) == pytest.approx((0.0004, 0.08))
    assert result.advised_level == 16
    assert [row.sampled for row in result.level_metrics.collect()] == [9] * 13


def test_h3_indexing_preserves_rows(spark, town):
    hex_gold = gold.gold_hex_table(spark, town)
    expected = by_sql("gold_trips_table", town).drop_columns(
        ["pickup_cell", "dropoff_cell"]
    )
    assert_same_rows(hex_gold.drop("pickup_h3", "dropoff_h3"), expected)

    indexed = gold.trips_hex_indexed(spark, town)
    assert_same_rows(
        indexed.select(*silver.TRIP_COLUMNS), by_sql("silver_trips_table", town)
    )
    cells = dict(indexed.select("pickup_geom", "pickup_h3").distinct().collect())
    assert cells[None] is None and cells["POINT (-737.600000 40.760000)"] is None
    assert cells["POINT (0.000000 0.000000)"] == 0x89754E64993FFFF
    assert all(cells[row.pickup_geom] == row.pickup_h3 for row in hex_gold.collect())


@pytest.mark.parametrize("to_silver", [silver.with_points, silver.slim_trips])
def test_gold_plan_has_no_shuffle_and_fits_jit_method_limit(
    spark, city, setting, capsys, to_silver
):
    setting("spark.sql.adaptive.enabled", "false")
    df = gold.gold_rows(
        to_silver(TRIPS.read(spark, city)), ZoneMap.read(spark, city).index("zone")
    )
    assert not re.search(r"\bExchange\b", get_physical_plan(df))
    df.explain("codegen")
    # The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is many times slower.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "name",
    [
        "silver_trips_table",
        "gold_trips_table",
        "sql_gold_run",
        "gold_daily_backfill",
        "trips_window_lookup",
        "stream_gold_trips",
    ],
)
def test_rerun_in_configured_warehouse_writes_no_new_data_files(
    spark, town, tmp_path, setting, name
):
    setting(ROOT_SETTING, tmp_path)
    setting(DATABASE_SETTING, f"kept_{name}")
    query = discover_queries()[name]
    query(spark, town)
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert_same_rows(query(spark, town), by_sql(name, town))
    assert initial_files and set(tmp_path.rglob("*.parquet")) == initial_files


def test_cli_runs_pipeline_on_raw_files(spark, town, tmp_path, capsys, setting):
    setting("spark.sql.session.timeZone", "UTC")
    west = made_up_town.feature(
        "West", None, "Polygon", [made_up_town.box(-73.78, 40.75, -73.76, 40.77)]
    )
    (tmp_path / "zones.geojson").write_text(
        made_up_town.feature_collection_json([west], indent=1)
    )
    input_args = [
        "--zones",
        str(tmp_path / "zones.geojson"),
        "--trips",
        TRIPS.path(town),
    ]
    cli.main(
        [
            "medallion",
            *input_args,
            "--database",
            "from_shell",
            "--root",
            str(tmp_path / "lake"),
        ]
    )
    trips_within_west = (
        by_sql("zoned_trips", town)
        .to_pandas()
        .query("pickup_objectid == 1 == dropoff_objectid")
    )
    assert capsys.readouterr().out.startswith(f"{len(trips_within_west)} gold rows")

    cli.main(["query", "zone_measures", town, "--output", str(tmp_path / "measures")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "measures")), by_sql("zone_measures", town)
    )
    cli.main(["list"])
    assert "od_matrix" in capsys.readouterr().out


def test_pipelines_write_separate_gold_tables_in_shared_warehouse(
    spark, town, tmp_path, setting
):
    setting(ROOT_SETTING, tmp_path)
    setting(DATABASE_SETTING, "shared_by_all")
    inputs = ZONE_FILES.path(town), TRIPS.path(town)
    exploration_gold = exploration.run(
        Warehouse.of_session(spark), *inputs, level=12
    ).gold
    assert {row.pickup_cell >> 58 for row in exploration_gold.collect()} == {12}
    for name in ("gold_trips_table", "medallion_full_run"):
        assert_same_rows(discover_queries()[name](spark, town), by_sql(name, town))


def test_opening_existing_database_with_different_root_raises(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="lies in"):
        Warehouse.open(spark, warehouse.database, str(tmp_path / "elsewhere"))


def test_trip_registration_is_idempotent(spark, town):
    def register_and_get_catalog_state() -> tuple:
        bronze.bronze_trips_register(spark, town)
        return spark.catalog.currentDatabase(), spark.sql("SHOW DATABASES").count()

    assert register_and_get_catalog_state() == register_and_get_catalog_state()


def test_only_well_formed_json_objects_are_readable(spark):
    valid_json = '{"type":"FeatureCollection","features":[{}]}'
    # Synthetic trailing garbage to append after the JSON object.
    suffixes = [
        ',"crs":null',
        ",{}",
        "]",
        "]}",
        ',{"type":"x"}]}',
        ',"complete":true}',
        "x",
    ]
    readable = {
        valid_json: True,
        f" {valid_json}\n": True,
        "{}": True,
        '{"type":"T","features":5}': True,
    }
    expected = readable | {valid_json + suffix: False for suffix in suffixes}
    # Deliberately malformed values nested inside a feature.
    expected |= {
        f'{{"features":[{{"a":[{value}]}}]}}': False
        for value in ("01", "NaN", "1,", r'"\q"')
    }
    files = create_df(spark, [(body, body) for body in expected], ZONE_FILES.schema)
    assert (
        dict(parse_collections(files).select("file_name", "readable").collect())
        == expected
    )
    assert_same_rows(select_readable_files(files), [(body,) for body in readable])


@pytest.mark.parametrize(
    ("source", "level", "used"), [("csv", None, 16), ("json", 0, 0), ("orc", 21, 21)]
)
def test_tuned_gold_supports_input_formats_and_grid_levels(
    town, town_trips, warehouse, tmp_path, source, level, used
):
    town_trips.write.save(str(tmp_path / "raw"), source, header=True)
    stored = tuned.run(
        warehouse, ZONES.path(town), str(tmp_path / "raw"), level, source
    )
    cell_columns = ["pickup_cell", "dropoff_cell"]
    assert_same_rows(
        stored.drop("level", *cell_columns),
        by_sql("gold_trips_table", town).drop_columns(cell_columns),
    )
    for row in stored.collect():
        x, y = map(float, row.pickup_geom[7:-1].split())
        expected_cell = (
            (used << 58)
            + (int((x + 180) * 2**used / 360) << 29)
            + int((y + 90) * 2**used / 180)
        )
        assert (row.level, row.pickup_cell) == (used, expected_cell)
