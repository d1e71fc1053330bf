"""A version of the zone dataset and the spatial joins that assign trips to its zones."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from curbgrid.functions import geojson, grid, shapes
from curbgrid.operators.polygon_index import PolygonIndex
from curbgrid.sources.tables import ZONES
from curbgrid.trips import BOTH_ENDS, TripEnd, trip_ends

ATTRIBUTES = {
    "zone": "properties.zone",
    "borough": "properties.borough",
    "area": shapes.area("shape"),
}


class ZoneMap:
    """GeoJSON features with a unique ``objectid``, ``properties`` and ``geometry``.

    A point matches every feature whose well-formed polygon contains it, so overlapping zones produce
    multiple matches. Indexes are built lazily and cached, so reuse one instance across jobs.
    """

    def __init__(self, features: DataFrame, level: int = grid.DEFAULT_LEVEL) -> None:
        self.features = features
        self.level = level
        self._indexes: dict[tuple[str, ...], PolygonIndex] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load the current version of the zone dataset."""
        return cls(ZONES.read(spark, data_dir))

    def ids(self) -> DataFrame:
        """Return the ``objectid`` of every feature, including those without a shape."""
        return self.features.select("objectid")

    def layer(self, *attributes: str) -> DataFrame:
        """Return ``objectid``, the requested ``ATTRIBUTES`` and ``shape`` for well-formed features."""
        shape = shapes.keep_well_formed(geojson.to_shape("geometry"))
        return self.features.selectExpr(
            "objectid", "properties", f"{shape} AS shape"
        ).selectExpr(
            "objectid",
            *(f"{ATTRIBUTES[name]} AS {name}" for name in attributes),
            "shape",
        )

    def measurable(self, *attributes: str) -> DataFrame:
        """Return ``layer`` with an ``area`` column, keeping only features above the area tolerance."""
        return self.layer(*attributes, "area").where(
            f"area > {shapes.area_tolerance('shape')}"
        )

    def index(self, *attributes: str) -> PolygonIndex:
        """Return a spatial index whose matches include ``objectid`` and the requested ``ATTRIBUTES``."""
        if attributes not in self._indexes:
            self._indexes[attributes] = PolygonIndex.build(
                self.layer(*attributes), self.level
            )
        return self._indexes[attributes]

    def match(self, trips: DataFrame, end: TripEnd) -> DataFrame:
        """Join trips to zones at the given end: one row per trip and zone, with its ``objectid``."""
        return self.index().join(trips, *end.point)

    def match_ends(self, trips: DataFrame) -> DataFrame:
        """Return one row per trip end and zone, with the ``trip_ends`` columns and ``objectid``."""
        return self.index().join(trip_ends(trips), "longitude", "latitude")

    def match_both(self, trips: DataFrame, *attributes: str) -> DataFrame:
        """Return one row per combination of trip, pickup zone and dropoff zone.

        Adds ``pickup_objectid``, ``dropoff_objectid`` and the requested attributes with the same prefixes.
        """
        matched = trips
        for end in BOTH_ENDS:
            aliases = (
                f"{name} AS {end.column(name)}" for name in ("objectid", *attributes)
            )
            matched = (
                self.index(*attributes)
                .select(*aliases)
                .join(matched, *end.point, counted=trips)
            )
        return matched

    def zoned(self, trips: DataFrame, *ends: TripEnd) -> DataFrame:
        """Filter to trips that match a zone at every given end, without duplicating rows."""
        matched = trips
        for end in ends:
            matched = self.index().join(
                matched, *end.point, how="left_semi", counted=trips
            )
        return matched
