"""Structured Streaming jobs.

Sources are folders of Parquet files that land over time (an extract written
in arrival order).  Every job keeps its progress and operator state in a
checkpoint folder, so a stopped job restarts where it left off, and writes
its sink inside ``foreachBatch`` in a way that makes replaying a micro-batch
harmless: it rewrites only the partition that the micro-batch owns.
"""
