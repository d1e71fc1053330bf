"""Well-known binary (WKB) serialization.

Spark has no built-in function that returns the bytes of a double, so the encoder is an Arrow UDF
and returns a ``Column`` instead of a SQL string.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# Byte order and geometry type codes from the OGC Simple Features standard.
LITTLE_ENDIAN = 1
POLYGON = 3
MULTIPOLYGON = 6

_HEADER_DTYPE = np.dtype([("order", "u1"), ("kind", "<u4"), ("count", "<u4")])
_COUNT_BYTES = 4
_POSITION_BYTES = 16


def from_shape(shape: str, multi: str | None = None) -> Column:
    """Encode a 2D shape as little-endian WKB, or return null for a null shape.

    Writes a MultiPolygon if ``multi`` is true or there isn't exactly one polygon, otherwise a Polygon.
    """
    if multi is None:
        # Spark chains a single-argument UDF with the UDF that produced the shape into one Python call.
        return F.arrow_udf(_encode_default, BinaryType())(F.expr(shape))
    return F.arrow_udf(_encode, BinaryType())(F.expr(shape), F.expr(multi))


def _encode_default(shape: pa.Array) -> pa.Array:
    return _encode(shape, pa.repeat(False, len(shape)))


def _encode(shape: pa.Array, multi: pa.Array) -> pa.Array:
    polygons = shape.flatten()
    rings = polygons.flatten()
    polygon_counts, ring_counts, position_counts = map(
        _list_lengths, (shape, polygons, rings)
    )
    is_multi = pc.fill_null(multi, False).to_numpy(zero_copy_only=False) | (
        polygon_counts != 1
    )
    is_multi &= shape.is_valid().to_numpy(zero_copy_only=False)

    # Count the bytes before each ring, polygon and shape, excluding headers of enclosing levels.
    first_ring = _starts(ring_counts)
    first_polygon = _starts(polygon_counts)
    bytes_before_ring = _starts(_COUNT_BYTES + _POSITION_BYTES * position_counts)
    bytes_before_polygon = bytes_before_ring[
        first_ring
    ] + _HEADER_DTYPE.itemsize * np.arange(len(polygons) + 1)
    multi_header_bytes = _starts(_HEADER_DTYPE.itemsize * is_multi)

    shape_offsets = bytes_before_polygon[first_polygon] + multi_header_bytes
    polygon_offsets = bytes_before_polygon[:-1] + np.repeat(
        multi_header_bytes[1:], polygon_counts
    )
    ring_shift = (
        polygon_offsets + _HEADER_DTYPE.itemsize - bytes_before_ring[first_ring[:-1]]
    )
    ring_offsets = bytes_before_ring[:-1] + np.repeat(ring_shift, ring_counts)

    data = np.empty(shape_offsets[-1], np.uint8)
    is_coordinate = np.ones(len(data), bool)
    for offsets, headers in (
        (
            shape_offsets[:-1][is_multi],
            _build_headers(MULTIPOLYGON, polygon_counts[is_multi]),
        ),
        (polygon_offsets, _build_headers(POLYGON, ring_counts)),
        (ring_offsets, position_counts.astype("<u4")),
    ):
        byte_indexes = (offsets[:, None] + np.arange(headers.itemsize)).ravel()
        data[byte_indexes] = headers.view(np.uint8)
        is_coordinate[byte_indexes] = False
    data[is_coordinate] = (
        rings.flatten().flatten().to_numpy().astype("<f8").view(np.uint8)
    )

    buffers = [None, pa.py_buffer(shape_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(pa.large_binary(), len(shape), buffers).cast(
        pa.binary()
    )
    return pc.if_else(shape.is_valid(), encoded, None)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _build_headers(geometry_type: int, counts: np.ndarray) -> np.ndarray:
    headers = np.empty(len(counts), _HEADER_DTYPE)
    headers["order"], headers["kind"], headers["count"] = (
        LITTLE_ENDIAN,
        geometry_type,
        counts,
    )
    return headers
