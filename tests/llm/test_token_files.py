"""Tests that token files round-trip the exact token IDs the tokenizer produces for each full text."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    collect_rows,
    make_documents_table,
)
from tickerloom.llm.encoder import TOKEN_ID_DTYPE, Encoder
from tickerloom.llm.token_files import (
    pack_token_ids,
    read_token_files,
    tokenizer_file,
    unpack_token_ids,
    write_token_files,
)

DROPS_SPACES = "word_bpe_49k.json"
KEEPS_SPACES = "byte_bpe_50k.json"


@cache
def encoder() -> Encoder:
    """Return an encoder with a cache small enough to be cleared frequently."""
    return Encoder(
        Tokenizer.from_file(tokenizer_file(DROPS_SPACES)).to_str(), remembered_ids=500
    )


def assert_same_ids_by_word(texts: pa.Array) -> None:
    for actual, expected in zip(
        encoder().encode_by_word(texts), encoder().encode(texts)
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=43)
    packed_value = sum(int(token) << i * bits for i, token in enumerate(ids))
    assert pack_token_ids(ids, bits) == packed_value.to_bytes(
        -(-43 * bits // 8), "little"
    )
    indices = np.array([42, 0, 7, 8, 7])
    assert (
        unpack_token_ids(pack_token_ids(ids, bits), indices, bits).tolist()
        == ids[indices].tolist()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=6)
        | st.sampled_from([*" \n\x1c~aJ.!Σ\u030c", "'s", "<|endoftext|>"])
    )
)
def test_encode_by_word_matches_full_text_encoding(fragments):
    assert_same_ids_by_word(
        pa.array(["skipped", "".join(fragments), "", " ".join(fragments)]).slice(1)
    )


def test_encode_by_word_matches_full_text_encoding_for_unicode_letters():
    rng = random.Random(0)
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    words = [
        *letters,
        *("".join(rng.choices(letters, k=rng.randrange(2, 6))) for _ in range(20_000)),
        "ΟΔΟΣ",
        "aİb",
    ]
    assert_same_ids_by_word(pa.array(words))


def test_added_token_is_matched_inside_a_word():
    tokenizer = Tokenizer.from_file(tokenizer_file(DROPS_SPACES))
    tokenizer.add_tokens(["qzq"])
    ids, _ = Encoder(tokenizer.to_str()).encode_by_word(pa.array(["aqzqa"]))
    assert tokenizer.token_to_id("qzq") in ids


def test_token_ids_are_stable_across_cache_hits_and_evictions():
    for length in (100, 100, 900, 100, 900):
        assert_same_ids_by_word(
            pa.array([", ".join(generate_words(random.Random(0), length))])
        )


@pytest.mark.parametrize(
    ("name", "end_id", "bits"), [(DROPS_SPACES, 1, 16), (KEEPS_SPACES, 2**16, 17)]
)
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, name, end_id, bits):
    rng = random.Random(0)
    output_dir = str(tmp_path)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *(generate_words(rng, rng.randrange(80)) for _ in range(60)),
        *make_edge_case_rows(),
    ]
    write_token_files(
        documents(session, rows),
        output_dir,
        tokenizer_file(name),
        end_id,
        by_word=name == DROPS_SPACES,
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    start = 0
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    for row in (
        make_documents_table(rows)
        .sort_by(sort_keys, null_placement="at_start")
        .to_pylist()
    ):
        ids = np.array(
            [
                *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
                end_id,
            ],
            TOKEN_ID_DTYPE,
        )
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids": ids.tobytes(),
            }
        )
        start += len(ids)
    assert (
        collect_rows(read_token_files(spark, output_dir).orderBy("start")) == expected
    )
    expected_subset = [row for row in expected if row["doc_id"] in (13, 15, 59)]
    assert (
        collect_rows(
            read_token_files(spark, output_dir, "doc_id IN (13, 15, 59)").orderBy(
                "start"
            )
        )
        == expected_subset
    )

    file_sizes = [file.stat().st_size for file in tmp_path.glob("blocks/*.bin")]
    assert len(file_sizes) > 1 and 0 <= sum(file_sizes) - start * bits / 8 < 2 * len(
        file_sizes
    )


def test_rerun_overwrites_output_even_with_empty_input(spark, tmp_path):
    for texts in (["a", "b"], []):
        write_token_files(
            documents(spark, texts), str(tmp_path), tokenizer_file(DROPS_SPACES), 1
        )
        assert read_token_files(spark, str(tmp_path)).count() == len(texts)


def test_raises_on_incompatible_tokenizer_or_missing_token_files(spark, tmp_path):
    with pytest.raises(ValueError, match="keeps white space"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            tokenizer_file(KEEPS_SPACES),
            1,
            by_word=True,
        )
    with pytest.raises(FileNotFoundError, match="no complete token files"):
        read_token_files(spark, str(tmp_path))
