"""Lakehouse jobs: bronze, silver and gold pipelines for raw trips and zone files, plus maintenance."""
