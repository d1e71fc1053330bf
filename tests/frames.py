"""Build small DataFrames from inline test data."""

import contextlib
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, which is much faster than using Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(spark: SparkSession, expression: str, rows: list, schema: str) -> list:
    """Evaluate a SQL expression on each row and return the values."""
    return (
        create_df(spark, rows, schema)
        .selectExpr(f"{expression} AS v")
        .toArrow()["v"]
        .to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
