"""Test token alignments and counts against a reference that encodes whole texts and counts all links in memory."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    collect_rows,
    make_documents_table,
)
from tickerloom.llm.aligner import Aligner
from tickerloom.llm.alignment import align_tokenizers
from tickerloom.llm.jobs import ALIGNED_TOKENIZERS, align_tokens
from tickerloom.llm.pair_counts import merge_runs
from tickerloom.llm.token_files import tokenizer_file

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u180e",
        "\u2003",
        "\u3000",
        "\0",
    ),
    *(
        "the",
        "it",
        "'s",
        "'",
        "é",
        "à",
        "12",
        ".",
        ");",
        "中文",
        "\U0001f600",
        "<s>",
        "<unk>",
        "<0x0A>",
        "<|endoftext|>",
    ),
]


def get_tokenizer_paths() -> list[str]:
    return list(map(tokenizer_file, ALIGNED_TOKENIZERS))


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(get_tokenizer_paths()[0])
    tokenizer_b = SentencePieceProcessor(model_file=get_tokenizer_paths()[1])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, tokenizer_b


@cache
def forgetful_aligner() -> Aligner:
    return Aligner(
        Path(get_tokenizer_paths()[0]).read_text(encoding="utf-8"),
        Path(get_tokenizer_paths()[1]).read_bytes(),
        True,
        20_000,
    )


@cache
def align_whole(text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Return both token counts, the groups and the links by mapping each byte to the tokens that cover it."""
    tokenizer_a, tokenizer_b = tokenizers()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    pieces = zip(ids_b, map(tokenizer_b.id_to_piece, ids_b))
    token_bytes_b = [
        (
            bytes([int(p[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else p.replace("▁", " ").encode()
        )
        for i, p in pieces
    ]
    if not text or b"".join(token_bytes_b) != f" {text}".encode():
        return 0, 0, [], []
    ids_a = encoding_a.ids
    tokenizations = (encoding_a.tokens, token_bytes_b)
    byte_to_token_a, byte_to_token_b = (
        [n for n, token in enumerate(tokens) for _ in token] for tokens in tokenizations
    )
    boundaries = sorted(
        set.intersection(
            *(set(accumulate(map(len, tokens), initial=0)) for tokens in tokenizations)
        )
    )
    groups = [
        "|".join(
            ",".join(map(str, ids[byte_to_token[start] : byte_to_token[end - 1] + 1]))
            for ids, byte_to_token in (
                (ids_a, byte_to_token_a),
                (ids_b, byte_to_token_b),
            )
        )
        for start, end in pairwise(boundaries)
    ]
    return (
        len(ids_a),
        len(ids_b),
        groups,
        [
            (ids_a[i], ids_b[j])
            for i, j in sorted(set(zip(byte_to_token_a, byte_to_token_b)))
        ],
    )


def reference_alignments(texts: list[str | None]) -> list[tuple]:
    alignments = list(map(align_whole, texts))
    counts = Counter(link for *_, links in alignments for link in links)
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)

    def summarize(
        n_a: int, n_b: int, groups: list[str], links: list[tuple[int, int]]
    ) -> tuple:
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        return (
            n_a,
            n_b,
            len(groups),
            len(links),
            n_best,
            sum(map(counts.get, links)),
            ";".join(groups),
        )

    return [summarize(*alignment) for alignment in alignments]


def reference_token_pairs(texts: list[str | None]) -> list[tuple]:
    pair_counts = defaultdict(Counter)
    for text in texts:
        for id_a, id_b in align_whole(text)[3]:
            pair_counts[id_b][id_a] += 1
    return sorted(
        (id_b, id_a, count, count / counts.total(), count == max(counts.values()))
        for id_b, counts in pair_counts.items()
        for id_a, count in counts.items()
    )


@pytest.mark.parametrize(
    "options", [{}, {"by_word": True, "buffer_links": 1, "fan_in": 2}]
)
def test_alignments_and_pair_counts_match_reference(spark, options):
    rng = random.Random(0)
    rows = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(200)
    ]
    rows += [generate_words(rng, 80) for _ in range(100)] + [
        "a mark ▁ for a space",
        *make_edge_case_rows(),
    ]
    table = make_documents_table(rows).to_pydict()
    expected = [
        (doc_id, *alignment)
        for doc_id, alignment in zip(
            table["doc_id"], reference_alignments(table["text"])
        )
    ]
    actual = align_tokenizers(
        documents(spark, rows).repartition(7), *get_tokenizer_paths(), **options
    )
    assert Counter(
        tuple(row.values()) for row in collect_rows(actual.documents)
    ) == Counter(expected)
    assert sorted(
        tuple(row.values()) for row in collect_rows(actual.id_pairs)
    ) == reference_token_pairs(table["text"])
    assert expected[300] == (300, 0, 0, 0, 0, 0, 0, "")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "▁"]) | st.text(max_size=2)
        ).map("".join),
        min_size=1,
    )
)
def test_by_word_alignment_matches_reference_despite_cache_eviction(texts):
    for text, row in zip(
        texts, forgetful_aligner().align(pa.array(texts)).to_pylist(), strict=True
    ):
        n_a, n_b, groups, links = align_whole(text)
        assert tuple(row.values()) == (
            n_a,
            n_b,
            len(groups),
            ";".join(groups),
            [id_b << 20 | id_a for id_a, id_b in links],
        )


def test_links_tied_for_max_count_are_all_marked_best(spark, tmp_path):
    # Tokenizer B encodes this word as one token and tokenizer A as two.
    documents(spark, ["für"]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = collect_rows(
        align_tokens(spark, str(tmp_path), output_dir=str(tmp_path / "output"))
    )
    id_pairs = spark.read.parquet(str(tmp_path / "output" / "id_pairs")).select(
        "count", "share", "is_best"
    )
    assert id_pairs.collect() == [(1, 1 / row["n_a"], True)] * row["n_a"]
    assert (row["n_b"], row["n_groups"]) == (1, 1) and row["n_a"] == row[
        "n_best"
    ] == row["count_sum"] > 1


@given(
    st.lists(st.dictionaries(st.integers(0, 40), st.integers(1, 2**50)), max_size=8),
    st.integers(1, 9),
)
def test_merge_runs_sums_counts_per_pair_in_sorted_order(runs, frame_size):
    def split_into_frames(run: dict[int, int]) -> list[np.ndarray]:
        return [
            np.array(sorted(run.items())[start : start + frame_size]).T
            for start in range(0, len(run), frame_size)
        ]

    merged = [
        entry
        for pairs, counts in merge_runs(map(split_into_frames, runs))
        for entry in zip(pairs, counts)
    ]
    assert merged == sorted(sum(map(Counter, runs), Counter()).items())


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_preserves_rows_when_input_has_no_tokens(spark, rows):
    alignments, id_pairs = align_tokenizers(
        documents(spark, rows), *get_tokenizer_paths(), by_word=True
    )
    assert [tuple(row.values()) for row in collect_rows(alignments.drop("doc_id"))] == [
        (0, 0, 0, 0, 0, 0, "")
    ] * len(rows)
    assert id_pairs.isEmpty()


def test_by_word_alignment_rejects_multi_word_tokens():
    tokenizer = Tokenizer.from_file(get_tokenizer_paths()[0])
    tokenizer.add_tokens(["New York"])
    with pytest.raises(ValueError, match="spans two words"):
        Aligner(
            tokenizer.to_str(),
            Path(get_tokenizer_paths()[1]).read_bytes(),
            by_word=True,
        )
