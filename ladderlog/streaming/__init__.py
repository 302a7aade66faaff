"""Structured Streaming jobs that keep a store's tables up to date.

Each job takes a streaming DataFrame and a store, and checkpoints to that store. None uses a
watermark, because polls can arrive weeks late and must still be processed. State that grows with
the log is therefore kept in time-partitioned tables, and a batch reads only the affected partitions.
"""
