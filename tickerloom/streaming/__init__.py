"""Structured Streaming jobs that incrementally update stored tables.

Each run processes the available data in micro-batches and then stops; rerunning with the same ``output_dir`` resumes
from the checkpoint. The top-ranked record per key is a streaming aggregate in Spark's state store. Partial aggregation
before the shuffle prevents heavily polled tickers from causing skew.

Corrections can arrive months late and must never be dropped, so there are no watermarks. State is kept in RocksDB on
the executors' disks, with changelog checkpointing. Each micro-batch writes only its changed rows to a ``batch=N``
folder, which is overwritten on retry so that writes are idempotent.
"""
