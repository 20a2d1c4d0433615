"""A blocked Bloom filter (Putze, Sanders and Singler 2007) that prunes non-matching rows before a join's shuffle."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 22

_BLOCK_BITS = 64
_BITS_SET = 5


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    key: str,
    n_keys: int,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``key`` may be in ``build_df``, with a false-positive rate below 1%.

    ``n_keys`` is an upper bound on the number of keys in ``build_df``. The filter is a table of 64-bit blocks, built
    and probed with built-in functions. It grows with the key count up to ``max_blocks``, which caps the broadcast
    size. The default cap is reached at 16 million keys, beyond which the false-positive rate rises.
    """
    n_blocks = min(max(math.ceil(n_keys * BITS_PER_KEY / _BLOCK_BITS), 1), max_blocks)
    key_hash = F.col("_hash")
    block_id = F.pmod(F.shiftrightunsigned(key_hash, 6 * _BITS_SET), F.lit(n_blocks))
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET)
    )
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ],
    )
    probe_df, build_df = (
        df.withColumn("_hash", F.xxhash64(key)) for df in (probe_df, build_df)
    )
    blocks = build_df.groupBy(block_id.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (block_id == F.col("_block")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return probe_df.join(F.broadcast(blocks), might_contain).drop(
        "_hash", "_block", "_bits"
    )
