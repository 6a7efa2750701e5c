"""Structured Streaming consumers of events and payment versions.

Events can arrive days late, and duplicates can be arbitrarily far apart. A watermark would drop
these rows, and without one Spark's state would grow unbounded. Each consumer therefore stores its
state in date-partitioned warehouse tables, and a micro-batch reads and rewrites only the affected
partitions. Results are exact regardless of batch order and size.
"""
