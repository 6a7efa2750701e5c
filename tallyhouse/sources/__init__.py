"""Storage layers: source files, the date-partitioned raw lake, the warehouse and scratch space."""
