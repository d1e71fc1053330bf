"""Reports on pickup and dropoff patterns, for transport, emergency and health planning."""
