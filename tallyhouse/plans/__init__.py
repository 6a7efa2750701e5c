"""Multi-step jobs that maintain the warehouse: loads, layer builds, refreshes and merges."""
