"""Align two tokenizations of every text and count token id co-occurrences across the corpus.

This is needed to map per-token labels, losses or logits from one model's vocabulary to another's. Texts are tokenized
once and never shuffled. Their links are counted as compressed runs; see ``pair_counts``.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.functions.sql import with_columns
from tickerloom.llm.aligner import Aligner
from tickerloom.llm.pair_counts import ROW_BITS, RUN_SCHEMA, PairCounts, spill
from tickerloom.llm.tables import select_sanitized_text
from tickerloom.llm.words import iter_text_chunks
from tickerloom.sources.outputs import OutputFolder

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(("row", "doc_id", *_COUNT_COLUMNS), pa.int64())
    | {"groups": pa.string()}
)
# Documents and runs share one table so that both come from the same task attempt and have consistent ``row`` ids.
_SPILL_SCHEMA = pa.unify_schemas([_ALIGNMENT_SCHEMA, RUN_SCHEMA])
_ROWS_PER_TASK = 2**36
_CHUNK_BYTES = 2**21


class Alignment(NamedTuple):
    """The result of ``align_tokenizers``. Both DataFrames come from the same pass over the texts.

    Attributes:
        documents: One row per input row, with ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``,
            ``n_links``, ``n_best`` (links with the highest count for their B id, including ties), ``count_sum`` (the
            sum of its links' counts) and ``groups`` (token ids formatted as ``a1,a2|b1;a3|b2,b3``).
        id_pairs: One row per linked ``b_id`` and ``a_id``, with the pair's ``count``, its ``share`` of that B id's
            links, and ``is_best`` if its count is the highest for that B id. The shares form a sparse matrix that maps
            B's vocabulary to A's.
    """

    documents: DataFrame
    id_pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    sentence_piece_path: str,
    *,
    keep: str = "groups",
    by_word: bool = False,
    buffer_links: int = 2**22,
    fan_in: int = 64,
) -> Alignment:
    """Encode every text with tokenizers A and B, and align their tokens by byte offset.

    A *group* ends wherever an A token and a B token end at the same byte. A *link* is a pair of overlapping A and B
    tokens, and its *count* is the number of links between the same two ids across the corpus.

    Special tokens are not added, and their strings are encoded as plain text. A text that is null, empty or fails to
    round-trip byte for byte through either tokenizer has no tokens, and all its counts are 0. Texts are never
    truncated. Each row is a separate document regardless of its id. Extra columns are ignored, and empty input produces
    no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        byte_level_path: Driver-local path to tokenizer A, a byte-level definition for the ``tokenizers`` library. Each
            text is passed to it with a leading space.
        sentence_piece_path: Driver-local path to tokenizer B, a SentencePiece model that adds the leading space itself.
        keep: SQL expression to return as ``groups``. Groups are four times the size of the text and are stored once.
        by_word: Align each distinct word once. This is several times faster and gives the same result if both
            tokenizers treat a space after a word as a hard boundary. Vocabularies with a token spanning such a space
            are rejected.
        buffer_links: Number of links a task buffers before spilling. Does not affect the result.
        fan_in: Approximate number of runs merged at a time. Does not affect the result.
    """
    if buffer_links < 1 or fan_in < 2:
        raise ValueError("buffer_links must be at least 1 and fan_in at least 2")
    spark = docs.sparkSession
    models = (
        Path(byte_level_path).read_text(encoding="utf-8"),
        Path(sentence_piece_path).read_bytes(),
    )
    # Validate the tokenizers on the driver instead of failing in every task.
    Aligner(*models, by_word)
    models_bc = spark.sparkContext.broadcast(models)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models_bc.value, by_word)
        first_row = TaskContext.get().partitionId() * _ROWS_PER_TASK
        return map(
            _pad_to_spill_schema,
            _align_and_spill(
                iter_text_chunks(batches, _CHUNK_BYTES),
                aligner,
                first_row,
                buffer_links,
            ),
        )

    spill_df = with_columns(
        select_sanitized_text(docs).mapInArrow(
            align_partition, from_arrow_schema(_SPILL_SCHEMA)
        ),
        groups=keep,
    )
    saved_df = OutputFolder(spark).save("alignments", spill_df)
    counts = PairCounts(
        saved_df.where("radix IS NOT NULL").select(RUN_SCHEMA.names), fan_in
    )
    stats_df = (
        saved_df.where("row IS NOT NULL")
        .join(counts.by_row(), "row", "left")
        .fillna(0, ["n_best", "count_sum"])
    )
    id_pairs_df = counts.by_pair().withColumnsRenamed(
        {"major": "b_id", "minor": "a_id"}
    )
    return Alignment(
        stats_df.select("doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", "groups"),
        id_pairs_df,
    )


def _align_and_spill(
    chunks: Iterator[pa.RecordBatch],
    aligner: Aligner,
    first_row: int,
    buffer_links: int,
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        aligned = aligner.align(chunk["text"])
        n_links = aligned["links"].value_lengths().cast(pa.int64())
        rows = buffered_rows + np.arange(chunk.num_rows)
        doc_columns = {
            name: aligned[name] for name in ("n_a", "n_b", "n_groups", "groups")
        }
        yield pa.record_batch(
            doc_columns
            | {"row": first_row + rows, "doc_id": chunk["doc_id"], "n_links": n_links}
        )

        buffer.append(
            aligned["links"].flatten().to_numpy() << ROW_BITS | np.repeat(rows, n_links)
        )
        buffered_rows += chunk.num_rows
        if sum(map(len, buffer)) >= buffer_links or buffered_rows >= 2 ** (
            ROW_BITS - 1
        ):
            yield spill(np.concatenate(buffer), first_row)
            buffer, buffered_rows, first_row = [], 0, first_row + buffered_rows
    if buffer:
        yield spill(np.concatenate(buffer), first_row)


def _pad_to_spill_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
    names = batch.schema.names
    columns = [
        batch[field.name] if field.name in names else pa.nulls(len(batch), field.type)
        for field in _SPILL_SCHEMA
    ]
    return pa.record_batch(columns, _SPILL_SCHEMA)
