"""Apply a Python function to each text in a DataFrame of documents."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.tables import select_sanitized_text
from tickerloom.llm.words import iter_text_chunks


def scan_texts(
    docs: DataFrame, scan_fn: Callable[[str], dict], schema_ddl: str
) -> DataFrame:
    """Apply ``scan_fn`` to each text and return ``doc_id`` plus the columns declared in ``schema_ddl``.

    ``scan_fn`` must return a dict keyed by column name.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            result_batch = pa.RecordBatch.from_pylist(
                [scan_fn(text) for text in chunk["text"].to_pylist()], schema
            )
            yield result_batch.add_column(0, "doc_id", chunk["doc_id"])

    return select_sanitized_text(docs).mapInArrow(
        scan_partition, f"doc_id bigint, {schema_ddl}"
    )
