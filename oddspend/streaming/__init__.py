"""Streaming jobs that update tables incrementally as rows arrive.

Each call processes the files that have arrived since the last call with the same `output` directory, then returns
the table. Schedule it as often as the table needs refreshing. Results are unaffected by out-of-order data,
duplicate deliveries or an interruption at any point.

Late data is always processed, so no job uses a watermark. Spark's state store therefore holds only per-vendor
state; anything that grows with the number of lines or calls is looked up in the persisted tables instead. Those are
partitioned by day or by vendor, and each micro-batch reads and rewrites only the partitions it affects.
"""
