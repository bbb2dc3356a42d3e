"""Bloom filter prefiltering to reduce the shuffle size of selective joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from eventlens.functions.columns import bit_mask

# Maximum number of 64-bit words in the bitmap, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**22


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to rows whose ``keys`` may occur in ``build_df``.

    This is a single-hash Bloom filter for key sets far larger than the few megabytes up to which
    Spark injects its own runtime filter. The false positive rate is 0.4% for a million keys in
    ``build_df`` and 31% for a hundred million.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    mask = bit_mask(key_hash)
    build_keys = build_df.select(
        *(col(key).try_cast(probe_df.schema[key].dataType) for key in keys)
    )
    bitmap = build_keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    is_set = (word_index == col("sieve_word")) & (
        mask.bitwiseAND(col("sieve_bits")) != 0
    )
    return probe_df.join(broadcast(bitmap), is_set, "left_semi")
