"""Bloom filter that avoids shuffling non-matching rows when the other side of a join is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 2**20
_BIT_INDEX_WIDTH = 6


def split_by_bloom_filter(
    rows: DataFrame, column: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``column`` against single-column ``keys``.

    Only a bitmap of the key hashes is broadcast, capped at 2^26 bits regardless of key count. The false positive
    rate is about 1.5% per million keys, so the possible matches still need an exact join.
    """
    [(key, dtype)] = keys.dtypes
    if dict(rows.dtypes)[column] != dtype:
        raise TypeError(f"{column} and {key} must have the same type")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_index(key))
    bitmap = keys.groupBy(_word(key).alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.join(F.broadcast(bitmap), _word(column) == F.col("_word"), "left")
    is_set = F.bit_get("_bits", _bit_index(column)).eqNullSafe(1)
    return probed.filter(is_set).select(rows.columns), probed.filter(~is_set).select(
        rows.columns
    )


def _word(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_WORDS))


def _bit_index(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - _BIT_INDEX_WIDTH).cast("int")
