"""A blocked Bloom filter that prunes most non-matching rows before a shuffle."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_PROBES = 3
# Keys per 64-bit word, giving false positive rates of about 1% and 50% respectively.
ROOMY_LOAD, FULL_LOAD = 4, 32


def bloom_size_in_words(num_keys: int, max_words: int) -> int:
    """Return the filter size in words for ``num_keys`` keys, or 0 if they would saturate a filter of ``max_words``."""
    return (
        min(-(-num_keys // ROOMY_LOAD), max_words)
        if num_keys <= max_words * FULL_LOAD
        else 0
    )


def sift(df: DataFrame, ids: DataFrame, num_words: int) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the single-column DataFrame ``ids``."""
    if not num_words:
        return df, df.limit(0)
    (key,) = ids.columns
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    bits = _bits(F.col(key))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = ids.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(mask).alias("_sieve_bits")
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("_sieve_word"), "left"
    )
    might_match = reduce(
        and_, (F.coalesce("_sieve_bits", F.lit(0)).bitwiseAND(bit) != 0 for bit in bits)
    )
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def _bits(key: Column) -> list[Column]:
    """Return a single-bit mask for each bit that the key sets in its word."""
    positions = (
        F.pmod(F.xxhash64(F.lit(probe), key), F.lit(64)).cast("int")
        for probe in range(NUM_PROBES)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
