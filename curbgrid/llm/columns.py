"""Pass input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame


def alias_passthrough_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns except ``required_cols`` so they cannot collide with intermediate columns."""
    return df.toDF(
        *(
            name if name in required_cols else _passthrough_alias(i)
            for i, name in enumerate(df.columns)
        )
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *output_cols: str
) -> DataFrame:
    """Restore the original columns and append ``output_cols``, which replace inputs of the same name."""
    input_cols = {
        i: name
        for i, name in enumerate(original_df.columns)
        if name.lower() not in output_cols
    }
    aliases = (
        _passthrough_alias(i) if _passthrough_alias(i) in df.columns else name
        for i, name in input_cols.items()
    )
    return df.select(*aliases, *output_cols).toDF(*input_cols.values(), *output_cols)


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct computed from ``text`` as top-level columns."""
    df = alias_passthrough_columns(documents, "text").withColumn("result", struct_col)
    return restore_columns(
        df.select("*", "result.*"), documents, *df.schema["result"].dataType.names
    )


def _passthrough_alias(position: int) -> str:
    return f"_carried_{position}"
