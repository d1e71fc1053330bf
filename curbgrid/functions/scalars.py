"""Scalar SQL helpers shared by the other expression builders."""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body`` so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_finite(*values: str) -> str:
    """Check that none of ``values`` is null, NaN or infinite. The result is never null."""
    conditions = " AND ".join(f"abs({value}) < double('Infinity')" for value in values)
    return f"coalesce({conditions}, false)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return f"least(greatest({value}, {low}), {high})"


def is_valid_point(longitude: str, latitude: str) -> str:
    """Check that the coordinates are in range and not (0, 0), which GPS receivers send for "no fix".

    Uses plain comparisons to allow Parquet predicate pushdown. Null if a coordinate is null.
    """
    return (
        f"({longitude} > -180D AND {longitude} < 180D AND {latitude} > -90D AND {latitude} < 90D"
        f" AND ({longitude} != 0D OR {latitude} != 0D))"
    )


def format_fixed_decimals(*values: str, decimals: int = 6) -> str:
    """Format numbers to exactly ``decimals`` places, space-separated; null unless all are finite.

    Formatting via a scaled integer is several times faster than ``format_string``, which is the
    fallback for values too small or too large for that approach.
    """
    scale = 10**decimals
    unit = f"{1 / scale:.{decimals}f}BD"
    formatted = (
        f"string(cast(bigint(rint({v} * {scale}D)) AS DECIMAL(15, 0)) * {unit})"
        for v in values
    )
    use_fast_path = " AND ".join(
        f"abs({v}) >= 1e-6D AND abs({v}) < {1e14 / scale}D" for v in values
    )
    pattern = " ".join([f"%.{decimals}f"] * len(values))
    return f"""CASE WHEN {use_fast_path} THEN concat_ws(' ', {", ".join(formatted)})
        WHEN {is_finite(*values)} THEN format_string('{pattern}', {", ".join(values)}) END"""
