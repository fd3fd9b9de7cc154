"""Structured Streaming jobs that incrementally update warehouse tables as exports arrive.

Rows can arrive days late and some clocks are skewed by years, so no watermark is both safe and
useful, and without one Spark's state store would grow unbounded. These jobs keep their state in
the warehouse instead, partitioned by date: each micro-batch is aggregated, then appended as deltas
or merged into the affected date partitions. Late rows are never dropped, and results don't depend
on batch boundaries.

Each ``start_`` function returns the running query. Without ``poll_every``, the query processes the
available files and stops. Restarting it on the same warehouse resumes from its checkpoint.
"""
