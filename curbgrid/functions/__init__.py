"""Scalar SQL expression builders for points, shapes, grids and timestamps.

The functions here take SQL expressions (usually column names) and return Spark SQL strings that use
only built-in functions. Pass the result to ``selectExpr``, ``where`` or ``F.expr``. The same expressions
define the ``st_*`` functions that ``curbgrid.functions.catalog`` registers for SQL users. Only ``wkb`` and
``hexagons`` need Python UDFs, and return a ``Column`` instead.

A *shape* is an ``array<array<array<array<double>>>>``, nested as polygons, rings (exterior ring first),
positions and coordinates (longitude, then latitude).
"""
