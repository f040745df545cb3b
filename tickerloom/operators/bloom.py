"""A Bloom filter semi-join implemented with DataFrame operations only.

Each key sets a few bits in one of a fixed number of 64-bit words, and the filter is a table of the nonzero words. It
has at most ``BLOOM_FILTER_WORDS`` rows regardless of the number of keys, so it can be broadcast without counting it
first. Small key sets produce small filters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.sql import to_aliased_columns

# The false positive rate is about 1 in 4,000 with a million keys, and 1 in 90 with ten million.
BLOOM_FILTER_WORDS = 2**21
_BITS_PER_KEY = 4


def bloom_semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    join_key: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return rows whose ``join_key`` is in ``keys_df``, plus false positives. ``df`` may be a stream and is not shuffled."""
    key_hash = f"xxhash64({join_key})"
    word_idx = f"pmod({key_hash}, {int(num_words)})"
    # A shift uses only the lowest six bits of its distance, so each term selects a bit from a different part of the hash.
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {58 - 6 * n})))"
        for n in range(_BITS_PER_KEY)
    )
    filter_df = keys_df.groupBy(*to_aliased_columns(bloom_word=word_idx)).agg(
        *to_aliased_columns(bloom_bits=f"bit_or({bitmask})")
    )
    return df.join(
        F.broadcast(filter_df),
        F.expr(f"bloom_word = {word_idx} AND (bloom_bits | {bitmask}) = bloom_bits"),
        "semi",
    )
