"""Structured Streaming jobs. Each takes streaming DataFrames and an output directory, and returns its running query.

Arbitrarily late trips still update their hour, so a watermark could never evict state. Running totals are therefore
kept in tables instead of a state store: each micro-batch is aggregated independently and merged into the affected date
partitions. Tables commit the batch ID atomically with the data, so replaying a batch after a restart is idempotent.
"""
