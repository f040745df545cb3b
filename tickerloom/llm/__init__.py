"""Text corpus preparation for language-model training: scans, filters, deduplication, search, mixing and output.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and all except search
return one row per input row. Each selects only the columns it needs, so extra columns are ignored regardless of their
names. Null text is treated as empty, texts are never truncated, and empty input produces an empty result.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor recomputes at most one step.
Nothing else in the library depends on this package.
"""
