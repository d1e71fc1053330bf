"""Models trained on trip data.

Each model is fitted from aggregates in a small, fixed number of passes regardless of data size,
with no sampling. All results are reproducible.
"""
