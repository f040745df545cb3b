"""Tokenize batches of texts into NumPy arrays of 64-bit word hashes, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_PUNCTUATION = np.isin(_BYTES, list(punctuation.encode()))
_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_CLOSING_MARK = np.isin(_BYTES, list(b'.,;:!?)"%$&#*'))
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32

# Half-open code point ranges, flattened as start, end pairs. The first tuple covers scripts written without spaces
# (Thai, Lao, Myanmar, Khmer, kana and Han); the second covers their ideographic and full-width punctuation and spaces.
_UNSPACED_SCRIPT_RANGES = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
    0xF900,
    0xFB00,
    0x20000,
    0x40000,
)
_WIDE_PUNCTUATION_RANGES = (
    0x3000,
    0x3040,
    0xFF01,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
)

# Lookup tables from byte to class. A word is a run of bytes of the same class, and class 0 marks delimiters.
SPLIT_ON_WHITESPACE = (~_SPACE).astype(np.uint8)
SPLIT_DROP_PUNCTUATION = (~_SPACE & ~_PUNCTUATION).astype(np.uint8)
SPLIT_KEEP_PUNCTUATION = SPLIT_ON_WHITESPACE + _PUNCTUATION
SPLIT_ON_NON_ALPHANUMERIC = (
    _LETTER | np.isin(_BYTES, list(digits.encode())) | (_BYTES >= 0x80)
).astype(np.uint8)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``chunk_bytes`` bytes of ``text``, to keep intermediate arrays small."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        boundaries = [
            *find_run_starts(cumulative_bytes // chunk_bytes).tolist(),
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every pair into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: word ``i`` is the ``lengths[i]`` bytes starting at ``data[starts[i]]``.

    The words of text ``t`` have indices from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def split(texts: pa.Array, class_table: np.ndarray) -> "Words":
        """Tokenize texts using a lookup table of byte classes. ``texts`` must not contain nulls."""
        data, text_offsets = texts_to_buffer(texts)
        return Words._of_runs(data, text_offsets, class_table.take(data))

    @staticmethod
    def plain(texts: pa.Array) -> "Words":
        """Tokenize into lowercase words without ASCII or typographic punctuation; split unspaced scripts by character."""
        data, text_offsets = texts_to_buffer(pc.utf8_lower(texts))
        byte_classes = SPLIT_DROP_PUNCTUATION.take(data)
        symbol_idx = np.flatnonzero(data == 0xC2)
        punct_idx = np.flatnonzero(data == 0xE2)
        punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
        byte_classes[
            np.concatenate(
                [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = 0
        wide_idx = np.flatnonzero(data >= 0xE0)
        code_points, sizes = _decode_code_points(data, wide_idx)
        is_punct, is_unspaced = (
            np.searchsorted(bounds, code_points, "right") % 2 == 1
            for bounds in (_WIDE_PUNCTUATION_RANGES, _UNSPACED_SCRIPT_RANGES)
        )
        byte_classes[ranges(wide_idx[is_punct], sizes[is_punct])] = 0
        return Words._of_runs(
            data,
            text_offsets,
            byte_classes,
            wide_idx[is_unspaced],
            (wide_idx + sizes)[is_unspaced],
        )

    @staticmethod
    def before_marks(texts: pa.Array) -> "Words":
        """Split on whitespace, and before any closing punctuation that follows an ASCII letter."""
        data, text_offsets = texts_to_buffer(texts)
        punct_idx = np.flatnonzero(_CLOSING_MARK.take(data))
        return Words._of_runs(
            data,
            text_offsets,
            SPLIT_ON_WHITESPACE.take(data),
            punct_idx[_LETTER[data[punct_idx - 1]]],
        )

    @staticmethod
    def _of_runs(
        data: np.ndarray,
        text_offsets: np.ndarray,
        byte_classes: np.ndarray,
        *split_points: np.ndarray
    ) -> "Words":
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        is_boundary[1:] = (
            byte_classes[1 : len(is_boundary)] != byte_classes[: len(is_boundary) - 1]
        )
        is_boundary[np.concatenate([text_offsets, *split_points])] = True
        in_word = byte_classes[: len(is_boundary) - 1] != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        last_idx = np.flatnonzero(is_boundary[1:] & in_word)
        return Words(
            data, starts, last_idx - starts + 1, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def contents(self, word_idx: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        data = self.data.tobytes()
        starts = self.starts[word_idx]
        return [
            data[start:end]
            for start, end in zip(
                starts.tolist(), (starts + self.lengths[word_idx]).tolist()
            )
        ]

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``max_bytes``, in eight-byte blocks. Long words fall back to xxHash."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = blocks[self.starts] & _PREFIX_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix64(first_block + lengths.astype(np.uint64) * ODD_MULTIPLIER)
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            next_block = blocks[
                self.starts[pending_idx] + offset
            ] & _PREFIX_BYTE_MASKS.take(lengths[pending_idx] - offset, mode="clip")
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ next_block)
            pending_idx = pending_idx[lengths[pending_idx] > offset + 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] :][: lengths[word_idx]]
            )
        return hashes


class Vocabulary:
    """A sorted set of hashes that supports vectorized lookups."""

    def __init__(self, hashes: np.ndarray):
        sorted_hashes = np.sort(hashes)
        self.hashes = sorted_hashes[find_run_starts(sorted_hashes)]

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the input hashes found in the vocabulary, and their positions in it."""
        prefix_bits = max(20, (8 * len(self)).bit_length())
        shift = 64 - prefix_bits
        occupied = np.zeros(2**prefix_bits, bool)
        occupied[(self.hashes >> shift).view(np.int64)] = True
        candidate_idx = np.flatnonzero(occupied.take((hashes >> shift).view(np.int64)))
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidate_idx]), len(self) - 1
        )
        is_match = self.hashes[positions] == hashes[candidate_idx]
        return candidate_idx[is_match], positions[is_match]


def _decode_code_points(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and byte lengths of the three- or four-byte UTF-8 characters at ``starts``."""
    first, second, third, fourth = (
        data[starts + offset].astype(np.int64) for offset in range(4)
    )
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    return np.where(first < 0xF0, code_points, code_points << 6 | fourth & 0x3F), 3 + (
        first >= 0xF0
    )


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, padded for eight-byte reads, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the bytes between consecutive offsets, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(pa.array(offsets, pa.int32()).to_numpy()),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
