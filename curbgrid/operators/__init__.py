"""Domain-agnostic DataFrame operators: spatial joins, overlays, graph algorithms and quantiles.

A *layer* is a DataFrame with one row per shape: an ID column first, then any attributes,
and a well-formed ``shape`` as described in ``curbgrid.functions``.
"""
