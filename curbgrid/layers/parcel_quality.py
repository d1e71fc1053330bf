"""Validate a WKT layer's geometries before spatial joins and repair them where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import grid, shapes, wkt
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.outlines import outline
from curbgrid.operators.self_crossing import self_crossing
from curbgrid.operators.tessellation import adaptive_level_sql, tessellate
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import PARCELS
from curbgrid.sources.warehouse import Warehouse

SILVER_TABLE = "parcels_silver"
QUARANTINE_TABLE = "parcels_quarantine"
# Edge intersections need more precision than the source's six decimal places.
REPAIR_DECIMALS = 9


def validate_parcels(parcels: DataFrame) -> DataFrame:
    """Add a ``status`` column with each parcel's first validation error, or ``valid``.

    The errors are ``missing``, ``empty``, ``not_polygon``, ``short_ring``, ``open_ring`` and
    ``self_crossing``. Duplicate positions and rings that touch without crossing are allowed.
    """
    parsed = checkpoint(_parse_geometry(parcels))
    self_intersecting = self_crossing(
        parsed.where("fault IS NULL").select("parcel_id", "shape")
    )
    self_intersection_lookup = Lookup.of(
        self_intersecting.withColumn("crossing", F.lit("self_crossing"))
    )
    return self_intersection_lookup.join(parsed, ["parcel_id"], how="left").selectExpr(
        *parcels.columns, "coalesce(fault, crossing, 'valid') AS status"
    )


def write_validation_results(
    warehouse: Warehouse, parcels: DataFrame
) -> list[DataFrame]:
    """Write valid parcels to the silver table and invalid ones, with their status, to quarantine."""
    target_table = f"IF(status = 'valid', '{SILVER_TABLE}', '{QUARANTINE_TABLE}')"
    table_columns = {
        SILVER_TABLE: parcels.columns,
        QUARANTINE_TABLE: [*parcels.columns, "status"],
    }
    return warehouse.replace_split(
        validate_parcels(parcels), target_table, table_columns
    )


def repair_parcels(parcels: DataFrame) -> DataFrame:
    """Return every parcel with the ``fault`` detected, the ``action`` taken and the final ``geometry``.

    Open rings are closed, and consecutive duplicate positions and rings with too few positions are
    dropped. A shape that self-intersects or has a zero-area ring is rebuilt from its interior under
    the even-odd rule. The action is ``kept`` (the WKT is unchanged), ``repaired``, or ``discarded``
    with a null geometry: truncated WKT is not reconstructed, and a shape that encloses no area
    can't be repaired.
    """
    is_zero_area = (
        f"{shapes.ring_area('r')} <= {shapes.area_tolerance('array(array(r))')}"
    )
    cleaned = checkpoint(
        _parse_geometry(parcels)
        .withColumn("mended", F.expr(_repair_rings("shape")))
        .selectExpr(
            *parcels.columns,
            "coalesce(fault, IF(mended != shape, 'repeated_position', NULL)) AS fault",
            f"exists(flatten(mended), r -> {is_zero_area}) AS has_flat_ring",
            "mended AS shape",
        )
    )
    self_intersecting = self_crossing(
        cleaned.where("size(shape) > 0").select("parcel_id", "shape")
    )
    self_intersection_lookup = Lookup.of(
        self_intersecting.withColumn("crosses", F.lit(True))
    )
    flagged = self_intersection_lookup.join(cleaned, ["parcel_id"], how="left")
    to_rebuild = flagged.where("crosses OR has_flat_ring").select("parcel_id", "shape")
    rebuilt_lookup = Lookup.of(
        tessellate(to_rebuild, adaptive_level_sql(grid.DEFAULT_LEVEL))
        .groupBy("parcel_id")
        .agg(F.collect_list("piece").alias("pieces"))
        .select("parcel_id", outline("pieces").alias("redrawn"))
    )
    repaired_wkt = wkt.from_shape(
        "shape", f"size(shape) > 1 OR {wkt.is_multi('geometry')}", REPAIR_DECIMALS
    )
    primary_fault = """coalesce(nullif(fault, 'repeated_position'),
        CASE WHEN crosses THEN 'self_crossing' WHEN has_flat_ring THEN 'flat_ring' END, fault)"""
    return (
        rebuilt_lookup.join(flagged, ["parcel_id"], how="left")
        .withColumn("shape", F.expr("IF(crosses OR has_flat_ring, redrawn, shape)"))
        .withColumn("fault", F.expr(primary_fault))
        .selectExpr(
            "parcel_id",
            "land_use",
            "fault",
            """CASE WHEN fault IS NULL THEN 'kept' WHEN size(shape) > 0 THEN 'repaired'
                ELSE 'discarded' END AS action""",
            f"CASE WHEN fault IS NULL THEN geometry WHEN size(shape) > 0 THEN {repaired_wkt} END AS geometry",
        )
    )


def _parse_geometry(parcels: DataFrame) -> DataFrame:
    """Add the parsed, unrepaired ``shape`` and the first ``fault`` detectable without comparing edges."""
    fault = rf"""CASE
        WHEN geometry IS NULL OR geometry RLIKE r'\A\s*+\z' THEN 'missing'
        WHEN {wkt.is_empty_polygon("geometry")} THEN 'empty'
        WHEN shape IS NULL THEN 'not_polygon'
        WHEN {shapes.has_short_ring("shape")} THEN 'short_ring'
        WHEN {shapes.has_open_ring("shape")} THEN 'open_ring' END"""
    parsed = parcels.withColumn("shape", F.expr(wkt.to_shape("geometry")))
    return parsed.withColumn("fault", F.expr(fault))


def _repair_rings(shape: str) -> str:
    """Close rings, deduplicate consecutive positions and drop rings that are too short.

    The whole polygon is dropped if its exterior ring is too short.
    """
    deduplicated = "filter(ring, (p, i) -> i = 0 OR p != ring[i - 1])"
    closing_position = "IF(ring[0] = element_at(ring, -1), array(), array(ring[0]))"
    closed = f"transform({shape}, rings -> transform(rings, ring -> concat({deduplicated}, {closing_position})))"
    return f"""transform(filter({closed}, rings -> size(rings[0]) >= {shapes.MIN_RING_POSITIONS}),
        rings -> filter(rings, ring -> size(ring) >= {shapes.MIN_RING_POSITIONS}))"""


def parcel_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid parcels to silver, quarantine the rest and return each parcel's status."""
    silver, quarantine = write_validation_results(
        Warehouse.of_session(spark), PARCELS.read(spark, data_dir)
    )
    valid = silver.selectExpr("parcel_id", "'valid' AS status")
    return valid.union(quarantine.select("parcel_id", "status"))


def parcel_geometry_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair open, self-intersecting and degenerate rings to prepare parcels for spatial joins."""
    return repair_parcels(PARCELS.read(spark, data_dir))
