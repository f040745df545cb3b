"""Read and write token ids as bit-packed binary files that support random access during training.

A token folder contains:

- ``blocks/*.bin``: byte-aligned blocks of whole documents. Id ``i`` of a block occupies ``bits`` bits starting at bit
  ``i * bits``, least significant first, where ``bits`` is the minimum width that fits every id in the vocabulary.
- ``index``: Parquet with one row per document, in ascending ``doc_id`` order: ``file``, ``block_offset`` (in bytes),
  ``first`` (token offset within the block), ``n_tokens`` and ``start`` (global token offset).
- ``format.json``: ``bits``, ``end_id`` and ``n_tokens``. It is written last and serves as the completion marker.

Each task attempt writes its own file, and the index references only files from attempts that Spark committed.
"""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.sql import to_aliased_columns
from tickerloom.llm.encoder import TOKEN_ID_DTYPE, Encoder
from tickerloom.llm.tables import select_sanitized_text
from tickerloom.llm.words import (
    counts_to_offsets,
    ranges,
    find_run_starts,
    iter_text_chunks,
)
from tickerloom.sources import files
from tickerloom.sources.markers import read_marker, write_marker
from tickerloom.sources.outputs import OutputFolder

_TOKEN_INDEX_SCHEMA = "doc_id bigint, file string, block_offset bigint, first bigint, n_tokens bigint, start bigint"
_TOKENIZER_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 (white) spaces, e.g. this: . Yes! "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort first, and duplicate ids are
    ordered by text. Executors write with PyArrow, which must have access to the folder's file system.
    Texts are never truncated, other columns are ignored, and empty input produces an empty index.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        folder: Output folder. An existing index is overwritten, and its block files are left orphaned.
        tokenizer_path: Path to a JSON definition for the ``tokenizers`` library, on the submitting machine.
        end_id: End-of-document token id.
        by_word: Encode each distinct word once and cache its ids. This is several times faster and gives identical
            ids for the tokenizers described in ``Encoder.encode_by_word``. A mismatch on a probe text raises an error.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if end_id < 0:
        raise ValueError(f"the end id must not be negative, got {end_id}")
    encoder = Encoder(definition)
    probe = pa.array([_TOKENIZER_PROBE_TEXT])
    if by_word and not np.array_equal(
        encoder.encode_by_word(probe)[0], encoder.encode(probe)[0]
    ):
        raise ValueError(
            f"{tokenizer_path} keeps white space or joins punctuation, so it cannot encode by word"
        )
    bits = max(end_id, 1, *encoder.tokenizer.get_vocab().values()).bit_length()
    blocks_uri = _normalize_s3_uri(files.make_folder(spark, f"{folder}/blocks"))
    # Python workers cache broadcast values across tasks, so the encoder and its word cache are reused.
    worker_state = spark.sparkContext.broadcast({"definition": definition})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = Encoder(worker_state.value["definition"])
        encode = (
            worker_state.value["encoder"].encode_by_word
            if by_word
            else worker_state.value["encoder"].encode
        )
        filesystem, root = pyarrow.fs.FileSystem.from_uri(blocks_uri)
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        tokens_written = 0
        with filesystem.open_output_stream(
            f"{root}/{file_name}", compression=None
        ) as stream:
            for chunk in iter_text_chunks(batches):
                ids, counts = encode(chunk["text"])
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                token_offsets, n_rows = counts_to_offsets(counts)[:-1], chunk.num_rows
                block = {
                    "doc_id": chunk["doc_id"],
                    "file": [file_name] * n_rows,
                    "block_offset": [stream.tell()] * n_rows,
                }
                stream.write(pack_token_ids(ids, bits))
                yield pa.record_batch(
                    block
                    | {
                        "first": token_offsets,
                        "n_tokens": counts,
                        "start": token_offsets + tokens_written,
                    }
                )
                tokens_written += counts.sum()

    write_marker(spark, f"{folder}/format.json", {})
    sorted_docs = (
        select_sanitized_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    local_index = OutputFolder(spark).save(
        "places", sorted_docs.mapInArrow(write_partition, _TOKEN_INDEX_SCHEMA)
    )
    # There is one file per task, and file names sort in document order.
    file_sizes = local_index.groupBy("file").agg(
        *to_aliased_columns(size="sum(n_tokens)")
    )
    base_offsets = file_sizes.select(
        "file",
        (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("base"),
    )
    index = (
        local_index.join(F.broadcast(base_offsets), "file")
        .withColumn("start", F.expr("base + start"))
        .select(*local_index.columns)
    )
    (n_tokens,) = (
        OutputFolder(spark, folder)
        .save("index", index)
        .selectExpr("coalesce(sum(n_tokens), 0)")
        .first()
    )
    write_marker(
        spark,
        f"{folder}/format.json",
        {"bits": bits, "end_id": end_id, "n_tokens": n_tokens},
    )


def read_token_files(
    spark: SparkSession, folder: str, predicate: str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 values) from a token folder.

    ``predicate`` is a SQL filter on the index. Only the byte range spanning the selected ids is read from each block.
    """
    if not (metadata := read_marker(spark, f"{folder}/format.json")):
        raise FileNotFoundError(f"there are no complete token files at {folder}")
    blocks_uri = _normalize_s3_uri(files.make_folder(spark, f"{folder}/blocks"))
    bits = metadata["bits"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(blocks_uri)
        for batch in batches:
            file_names = batch["file"].to_numpy(zero_copy_only=False)
            offsets = batch["block_offset"].to_numpy()
            boundaries = [
                *find_run_starts(file_names, offsets).tolist(),
                batch.num_rows,
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                rows = batch.slice(start, end - start)
                counts = rows["n_tokens"].to_numpy()
                with filesystem.open_input_file(f"{root}/{file_names[start]}") as file:
                    ids = _read_block(
                        file,
                        int(offsets[start]),
                        ranges(rows["first"].to_numpy(), counts),
                        bits,
                    )
                ids_column = pa.array(
                    [part.tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])],
                    pa.binary(),
                )
                yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", ids_column
                )

    index = (
        spark.read.schema(_TOKEN_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .filter(predicate)
    )
    # The index is much smaller than the token data it references, so size partitions by token count.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, metadata["n_tokens"] // 2**26
    )
    by_block = index.repartition(
        n_partitions, "file", "block_offset"
    ).sortWithinPartitions("start")
    return by_block.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def pack_token_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids of up to 32 bits. Eight ids fill ``bits`` bytes, so packing runs as eight vectorized lanes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), TOKEN_ID_DTYPE)
    lanes.ravel()[: len(ids)] = ids
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = (lanes[:, lane].astype("<u8") << shift).view(np.uint8)
        for byte_index in range(-(-(shift + bits) // 8)):
            packed[:, byte_offset + byte_index] |= shifted[byte_index::8]
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_token_ids(packed: bytes, positions: np.ndarray, bits: int) -> np.ndarray:
    """Unpack the ids at ``positions`` from the output of ``pack_token_ids``."""
    int64_windows = np.ndarray(len(packed) + 1, "<i8", packed + bytes(8), strides=(1,))
    bit_offsets = positions * bits
    return (int64_windows[bit_offsets >> 3] >> (bit_offsets & 7)).astype(
        TOKEN_ID_DTYPE
    ) & TOKEN_ID_DTYPE.type(2**bits - 1)


def _read_block(
    file: pa.NativeFile, block_offset: int, positions: np.ndarray, bits: int
) -> np.ndarray:
    aligned_start = int(positions[0]) // 8 * 8
    n_bytes = -(-(int(positions[-1]) + 1 - aligned_start) * bits // 8)
    packed = file.read_at(n_bytes, block_offset + aligned_start * bits // 8)
    if len(packed) < n_bytes:
        raise OSError("a token file is shorter than its index says")
    return unpack_token_ids(packed, positions - aligned_start, bits)


def _normalize_s3_uri(uri: str) -> str:
    return uri.replace("s3a://", "s3://", 1)
