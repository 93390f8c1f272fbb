"""Structured Streaming jobs over staged fare batches.

Staging is written as Parquet partitioned by batch; these jobs consume its
files as they land.  Progress lives in a checkpoint folder, every sink write
is keyed by the micro-batch id (a replayed micro-batch overwrites its own
output), so a restart neither loses nor doubles rows.
"""
