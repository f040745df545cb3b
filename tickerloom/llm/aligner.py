"""Batched token alignment between a byte-level tokenizer and a SentencePiece tokenizer."""

import os
from collections.abc import Callable
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerloom.llm.pair_counts import ID_BITS, encode_pair_keys
from tickerloom.llm.words import to_binary_array, texts_to_buffer, counts_to_offsets

_SPACE_MARKER = "▁"
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups")

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points starting at 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The separator before an id in ``groups``: within one tokenizer's ids, at the start of a group, and before its B ids.
_SEPARATORS = ",;|"
_MAX_WHITESPACE_CODE_POINT = 0x3000
_PIECE_BATCH_SIZE = 2**13
_PIECES_PER_CALL = 24
# Memory overhead of a Python dict entry, excluding the key's own bytes.
_BYTES_PER_KEY = 120


class Aligner:
    """Aligns the tokens of tokenizers A and B. A receives the text with a leading space; B adds that space itself.

    With ``by_word``, texts are split before each space that follows non-whitespace, and each distinct piece is aligned
    once. Alignments are cached, and the cache is cleared once it exceeds roughly ``max_cache_bytes``.
    """

    def __init__(
        self,
        byte_level_json: str,
        sentence_piece_model: bytes,
        by_word: bool,
        max_cache_bytes: int = 2**27,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(byte_level_json)
        self._b = SentencePieceProcessor(model_proto=sentence_piece_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._spellings = _byte_level_token_bytes(self._a), _sentence_piece_token_bytes(
            self._b
        )
        self._ids = max(map(len, self._spellings))
        if self._ids > 2**ID_BITS:
            raise ValueError(f"a vocabulary may have {2**ID_BITS} ids at most")
        if by_word and any(
            len(_split_words(vocab_bytes)[0]) > len(vocab_bytes)
            for vocab_bytes in self._spellings
        ):
            raise ValueError(
                "a token spans two words, so these tokenizers cannot be run by word"
            )
        self._written = pa.array(
            [f"{sep}{id_}" for sep in _SEPARATORS for id_ in range(self._ids)],
            pa.binary(),
        )
        self._by_word = by_word
        self._limit = max_cache_bytes
        self._forget()

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Return ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` for each text.

        Links are (B, A) id pairs packed by ``encode_pair_keys``. A text has no tokens if it is empty or fails to
        round-trip byte for byte through either tokenizer.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        ).cast(pa.binary())
        pieces, offsets = (
            _split_words(prefixed)
            if self._by_word
            else (prefixed, np.arange(len(texts) + 1))
        )
        cache_indices = self._numbers_of(pieces)
        is_lossless = (
            np.diff(
                counts_to_offsets(self._known["n_a"].to_numpy()[cache_indices] == 0)[
                    offsets
                ]
            )
            == 0
        )
        aligned = self._known.take(
            cache_indices[np.repeat(is_lossless, np.diff(offsets))]
        )
        offsets = counts_to_offsets(np.diff(offsets) * is_lossless)

        counts = {
            name: np.diff(counts_to_offsets(aligned[name].to_numpy())[offsets])
            for name in _COUNT_COLUMNS
        }
        groups = pc.binary_replace_slice(
            _concat_segments(aligned["groups"], offsets), 0, 1, ""
        ).view(pa.string())
        links = pa.ListArray.from_arrays(
            aligned["links"].offsets.take(offsets), aligned["links"].values
        )
        return pa.record_batch(counts | {"groups": groups, "links": links})

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._known, self._key_bytes = self._align_pieces(pa.array([], pa.binary())), 0

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's row index in the alignment cache, aligning and caching any misses."""
        if self._known.nbytes + self._key_bytes > self._limit:
            self._forget()
        encoded = pieces.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = np.fromiter(map(self._numbers.get, distinct, repeat(-1)), np.int32)
        misses = np.flatnonzero(indices < 0)
        indices[misses], uncached = len(self._numbers) + np.arange(
            len(misses)
        ), encoded.dictionary.take(misses)
        self._numbers.update(zip(distinct[misses], count(len(self._numbers))))
        batches = (
            self._align_pieces(uncached[i : i + _PIECE_BATCH_SIZE])
            for i in range(0, len(uncached), _PIECE_BATCH_SIZE)
        )
        self._known = pa.concat_batches([self._known, *batches])
        self._key_bytes += uncached.nbytes + len(uncached) * _BYTES_PER_KEY
        return indices[encoded.indices.to_numpy()]

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _encode_b(self, texts: list[str]) -> list[list[int]]:
        return (
            self._b.encode([text[1:] for text in texts], num_threads=1) if texts else []
        )

    def _align_pieces(self, pieces: pa.Array) -> pa.RecordBatch:
        """Align the pieces' concatenated tokens. Each span between consecutive A or B token ends is one link."""
        runs = _find_run_boundaries(pieces, _PIECES_PER_CALL if self._by_word else 1)
        a, b = (
            _TokenBatch(pieces, runs, *args)
            for args in zip((self._encode_a, self._encode_b), self._spellings)
        )
        a.keep(a.is_sound & b.is_sound)
        b.keep(a.is_sound & b.is_sound)

        end_counts = np.bincount(np.append(a.ends, b.ends))
        ends = np.flatnonzero(end_counts)
        shared_ends = np.flatnonzero(end_counts == 2)
        piece_ends = np.append(0, a.ends)[counts_to_offsets(a.counts)]
        links = encode_pair_keys(
            b.ids[np.searchsorted(b.ends, ends)], a.ids[np.searchsorted(a.ends, ends)]
        )

        sort_keys = np.append(
            2 * np.searchsorted(shared_ends, a.ends),
            2 * np.searchsorted(shared_ends, b.ends) + 1,
        )
        order = np.argsort(sort_keys, kind="stable")
        separators = np.where(
            np.diff(sort_keys[order], prepend=-1) > 0, 1 + sort_keys[order] % 2, 0
        )
        serialized_ids = self._written.take(
            separators * self._ids + np.append(a.ids, b.ids)[order]
        )
        counts = (
            a.counts,
            b.counts,
            np.diff(np.searchsorted(shared_ends, piece_ends, "right")),
        )
        return pa.record_batch(
            {
                name: values.astype(np.int32)
                for name, values in zip(_COUNT_COLUMNS, counts)
            }
            | {
                "groups": _concat_segments(
                    serialized_ids, counts_to_offsets(a.counts + b.counts)
                ),
                "links": pa.ListArray.from_arrays(
                    np.searchsorted(ends, piece_ends, "right"), links
                ),
            }
        )


class _TokenBatch:
    """One tokenizer's output: flattened ``ids``, plus token ``counts`` and a round-trip flag ``is_sound`` per piece.

    The overhead of a tokenizer call is about the cost of encoding a word, so whole runs of pieces are encoded at once.
    Pieces are encoded individually only if a run fails to round-trip, to identify which of them failed.
    """

    def __init__(
        self,
        pieces: pa.Array,
        runs: np.ndarray,
        encode: Callable,
        vocab_bytes: pa.Array,
    ):
        for offsets in (runs, np.arange(len(pieces) + 1)):
            texts = _concat_segments(pieces, offsets)
            encoded = encode(texts.view(pa.string()).to_pylist())
            self.ids = np.fromiter(chain.from_iterable(encoded), np.int64)
            self.counts = np.fromiter(map(len, encoded), np.int64)
            self._bytes = vocab_bytes.take(self.ids)
            self.is_sound = np.asarray(
                pc.equal(
                    _concat_segments(self._bytes, counts_to_offsets(self.counts)), texts
                )
            )
            if len(texts) == len(pieces):
                break
            if self.is_sound.all():
                self.counts = np.diff(
                    np.searchsorted(self.ends, texts_to_buffer(pieces)[1], "right")
                )
                self.is_sound = np.ones(len(pieces), bool)
                break

    @property
    def ends(self) -> np.ndarray:
        """The end byte offset of each token."""
        return np.cumsum(pc.binary_length(self._bytes).to_numpy(), dtype=np.int64)

    def keep(self, pieces: np.ndarray) -> None:
        """Drop the tokens of every piece not selected by the boolean mask ``pieces``."""
        token_mask = np.repeat(pieces, self.counts)
        self.ids, self._bytes, self.counts = (
            self.ids[token_mask],
            self._bytes.filter(token_mask),
            self.counts * pieces,
        )


def _concat_segments(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts between each pair of consecutive offsets."""
    data, byte_offsets = texts_to_buffer(parts)
    return to_binary_array(data, byte_offsets[offsets])


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a whitespace character or SentencePiece's space marker."""
    table = np.zeros((256, 256), bool)
    for char in (
        *filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))),
        _SPACE_MARKER,
    ):
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each interior space that follows non-whitespace. Return the pieces and each text's piece offset."""
    data, offsets = texts_to_buffer(texts)
    is_interior_space = data == ord(" ")
    is_interior_space[offsets] = is_interior_space[offsets - 1] = False
    spaces = np.flatnonzero(is_interior_space)
    split_points = spaces[~_WHITESPACE_SUFFIX_TABLE[data[spaces - 2], data[spaces - 1]]]
    insert_at = np.searchsorted(split_points, offsets)
    return to_binary_array(
        data, np.insert(split_points, insert_at, offsets)
    ), insert_at + np.arange(len(offsets))


def _find_run_boundaries(pieces: pa.Array, max_pieces: int) -> np.ndarray:
    """Return the offsets of runs that ``_split_words`` splits into the same pieces. Trailing whitespace ends a run."""
    data, offsets = texts_to_buffer(pieces)
    is_boundary = (
        np.arange(len(offsets)) % max_pieces == 0
    ) | _WHITESPACE_SUFFIX_TABLE[data[offsets - 2], data[offsets - 1]]
    return np.union1d(np.flatnonzero(is_boundary), [len(pieces)])


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    byte_decoder = dict(zip(count(256), remapped_bytes))
    tokens = (
        tokenizer.id_to_token(id_) or ""
        for id_ in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ],
        pa.binary(),
    )


def _sentence_piece_token_bytes(processor: SentencePieceProcessor) -> pa.Array:
    ids = list(range(len(processor)))
    token_bytes = (
        (
            bytes.fromhex(piece[3:-1])
            if is_byte
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for piece, is_byte in zip(processor.id_to_piece(ids), processor.is_byte(ids))
    )
    return pa.array(token_bytes, pa.binary())
