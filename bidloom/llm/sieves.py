"""Per-group Bloom filters stored as an array column, using only built-in expressions.

Spark's own Bloom filter must be constant across a query. These filters are joined to the rows that
probe them, so each stays local to its group's task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each hash sets bits in a single word. At this load, the false positive rate is about 4%.
_BITS_PER_HASH, _HASHES_PER_WORD = 3, 8

# Words per block. The upper 32 bits of a hash select the block, so nearby hashes are read together.
_BLOCK_WORDS = 8


def build_bloom_filters(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one Bloom filter (``sieve``) per group from the 64-bit ``hash`` column.

    Each filter is sized by the ``capacity`` column, which must be constant within a group.
    Exceeding that many hashes raises the false positive rate but never causes false negatives.
    """
    hash_col = F.col("hash")
    num_blocks = F.expr(f"capacity DIV {_HASHES_PER_WORD * _BLOCK_WORDS} + 1")
    words = (F.expr(f"bit_or(bits * int(word = {n}))") for n in range(_BLOCK_WORDS))
    zero_words = F.array_repeat(F.lit(0).cast("long"), _BLOCK_WORDS)
    empty_blocks = F.transform(
        F.expr("array_except(sequence(0, blocks - 1), filled.block)"),
        lambda block: F.struct(block.alias("block"), zero_words.alias("words")),
    )
    return (
        df.withColumns(
            {"blocks": num_blocks, "word": _word(hash_col), "bits": _bit_mask(hash_col)}
        )
        .groupBy(
            *keys, "blocks", _hash_to_range(hash_col, F.col("blocks")).alias("block")
        )
        .agg(F.array(*words).alias("words"))
        .groupBy(*keys, "blocks")
        .agg(F.collect_list(F.struct("block", "words")).alias("filled"))
        .select(
            *keys,
            F.flatten(F.sort_array(F.concat("filled", empty_blocks))["words"]).alias(
                "sieve"
            ),
        )
    )


def might_contain(bloom_filter: Column, hash_col: Column) -> Column:
    """Test a hash for membership in a Bloom filter. False positives are possible."""
    block_start = _hash_to_range(hash_col, F.size(bloom_filter)).bitwiseAND(
        -_BLOCK_WORDS
    )
    word = F.get(bloom_filter, (block_start + _word(hash_col)).cast("int"))
    return _bit_mask(hash_col).bitwiseAND(F.bitwise_not(word)) == 0


def _hash_to_range(hash_col: Column, upper_bound: Column) -> Column:
    """Scale the upper 32 bits of a hash to the range [0, ``upper_bound``)."""
    return F.shiftright(F.shiftrightunsigned(hash_col, 32) * upper_bound, 32)


def _word(hash_col: Column) -> Column:
    return F.shiftright(hash_col, 6 * _BITS_PER_HASH).bitwiseAND(_BLOCK_WORDS - 1)


def _bit_mask(hash_col: Column) -> Column:
    positions = (
        F.shiftright(hash_col, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_HASH)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
