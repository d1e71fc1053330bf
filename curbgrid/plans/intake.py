"""Trip ingestion: parse depot CSV files and validate raw trips before the silver layer.

Invalid records are not dropped. They are written to a quarantine table with the rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions.scalars import is_finite
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIP_COLUMNS, TRIP_CSV_LINES, TRIPS
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import DROPOFF, PICKUP

CSV_TRIPS_TABLE = "csv_trips_bronze"
CSV_QUARANTINE_TABLE = "csv_lines_quarantine"
ACCEPTED_TABLE = "trips_accepted"
QUARANTINE_TABLE = "trips_quarantine"

# Required format for each data type. A cast alone would also accept "nan", "1e3" or a date without a time.
FIELD_PATTERNS = {
    "bigint": "-?[0-9]++",
    "int": "-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
# Maps each error flag to the condition that a valid trip must satisfy.
TRIP_RULES = {
    "bad_pickup": PICKUP.is_valid,
    "bad_dropoff": DROPOFF.is_valid,
    "bad_times": "dropoff_datetime >= pickup_datetime",
    "bad_distance": f"{is_finite('trip_distance')} AND trip_distance >= 0",
    "bad_amount": f"{is_finite('total_amount')} AND total_amount >= 0",
}


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding a ``status`` and the typed trip columns.

    The status is ``blank``, ``header``, ``field_count``, ``bad_value`` or ``ok``, whichever applies
    first. The trip columns are null unless it is ``ok``. Fields are assumed to be unquoted.
    """
    field_exprs = [
        f"nullif(btrim(get(fields, {i}), ' \\r'), '')" for i in range(len(TRIP_COLUMNS))
    ]
    fields_df = lines.selectExpr(
        "*", f"split(raw_line, ',', {len(TRIP_COLUMNS) + 1}) AS fields"
    ).selectExpr(
        "*",
        *(
            f"{expr} AS text_{name}"
            for expr, name in zip(field_exprs, TRIP_COLUMNS, strict=True)
        ),
    )
    typed_df = fields_df.selectExpr(
        "*", *(f"{_cast_field_sql(name)} AS {name}" for name in TRIP_COLUMNS)
    )
    cast_failed_sql = " OR ".join(
        f"({name} IS NULL AND text_{name} IS NOT NULL)" for name in TRIP_COLUMNS
    )
    status_sql = f"""CASE
        WHEN raw_line IS NULL OR (size(fields) = 1 AND text_trip_id IS NULL) THEN 'blank'
        WHEN text_trip_id = 'trip_id' THEN 'header'
        WHEN size(fields) != {len(TRIP_COLUMNS)} THEN 'field_count'
        WHEN trip_id IS NULL OR {cast_failed_sql} THEN 'bad_value'
        ELSE 'ok' END"""
    return typed_df.withColumn("status", F.expr(status_sql)).selectExpr(
        *lines.columns,
        "status",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in TRIP_COLUMNS),
    )


def _cast_field_sql(name: str) -> str:
    data_type = TRIP_COLUMNS[name]
    text_column = f"text_{name}"
    if data_type == "string":
        return text_column
    return rf"IF({text_column} RLIKE r'\A{FIELD_PATTERNS[data_type]}\z', try_cast({text_column} AS {data_type}), NULL)"


def ingest_trip_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append valid lines to the bronze table and malformed lines to quarantine; return all parsed lines.

    Loads are idempotent on the unique ``line_id``: reloading a file adds no rows, and an
    interrupted load can be completed by rerunning it.
    """
    parsed_lines = checkpoint(parse_trip_lines(lines))
    valid_lines = parsed_lines.where("status = 'ok'").select(
        "line_id", "file_name", *TRIP_COLUMNS
    )
    malformed_lines = parsed_lines.where(
        "status IN ('field_count', 'bad_value')"
    ).select(*lines.columns, "status")
    warehouse.append_new(CSV_TRIPS_TABLE, valid_lines, "line_id")
    warehouse.append_new(CSV_QUARANTINE_TABLE, malformed_lines, "line_id")
    return parsed_lines


def flag_trips(trips: DataFrame) -> DataFrame:
    """Add a non-null error flag for each of ``TRIP_RULES``, and ``accepted``, true when no flag is set."""
    flag_exprs = (
        f"NOT coalesce({rule}, false) AS {flag}" for flag, rule in TRIP_RULES.items()
    )
    return trips.selectExpr("*", *flag_exprs).selectExpr(
        "*", f"NOT ({' OR '.join(TRIP_RULES)}) AS accepted"
    )


def store_validated(warehouse: Warehouse, trips: DataFrame) -> list[DataFrame]:
    """Write accepted trips unchanged and quarantine the rest with their error flags; return both tables."""
    target_table_sql = f"IF(accepted, '{ACCEPTED_TABLE}', '{QUARANTINE_TABLE}')"
    columns_by_table = {
        ACCEPTED_TABLE: trips.columns,
        QUARANTINE_TABLE: [*trips.columns, *TRIP_RULES],
    }
    return warehouse.replace_split(
        flag_trips(trips), target_table_sql, columns_by_table
    )


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines into bronze and quarantine, and return each line's status and parsed values."""
    parsed_lines = ingest_trip_lines(
        Warehouse.of_session(spark), TRIP_CSV_LINES.read(spark, data_dir)
    )
    return parsed_lines.select("line_id", "status", *TRIP_COLUMNS)


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw trips into accepted and quarantine tables, and return each trip's validation flags."""
    accepted, quarantined = store_validated(
        Warehouse.of_session(spark), TRIPS.read(spark, data_dir)
    )
    accepted_flags = accepted.selectExpr(
        "trip_id", *["false"] * len(TRIP_RULES), "true"
    )
    return quarantined.selectExpr("trip_id", *TRIP_RULES, "false AS accepted").union(
        accepted_flags
    )
