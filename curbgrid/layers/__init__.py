"""Polygon layer jobs: zones, land parcels and grid level selection."""
