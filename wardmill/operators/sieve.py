"""A Bloom filter as a column expression, used to drop most unmatched rows before a join's shuffle.

It has no false negatives and a false-positive rate of about 1%, so it must be followed by an exact check. Its size is
capped: very large key sets raise the false-positive rate, which affects performance but not results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitwise_not,
    call_function,
    collect_list,
    conv,
    explode,
    flatten,
    floor,
    get,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.sources.scratch import materialize

# Each block is a 4 KB Spark bitmap, so a filter takes at most 32 MB.
MAX_BLOCKS = 8192
_BLOCK_WORDS = 512
_KEYS_PER_WORD = 4

# The three lowest 6-bit groups of a hash each select a bit within a 64-bit word. The remaining bits select the word.
_BIT_SHIFTS = 0, 6, 12
_WORD_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that is valid only within the scratch scope in which it was built."""

    words: DataFrame
    blocks: int
    key_types: tuple[DataType, ...]

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a filter using all columns of ``keys`` as a composite key. The input is scanned twice."""
        blocks = min(MAX_BLOCKS, keys.count() // (_KEYS_PER_WORD * _BLOCK_WORDS) + 1)
        word_index, bits = _place(xxhash64(*keys.columns), blocks)
        # Words are read from the bitmap in big-endian byte order.
        positions = array(
            *[word_index % _BLOCK_WORDS * 64 + bit.bitwiseXOR(56) for bit in bits]
        )
        set_bits_df = keys.select(
            floor(word_index / _BLOCK_WORDS).alias("block"),
            explode(positions).alias("position"),
        )
        empty_blocks_df = keys.sparkSession.range(blocks, numPartitions=1).select(
            "id", lit(None)
        )
        bitmaps_df = (
            set_bits_df.union(empty_blocks_df)
            .groupBy("block")
            .agg(bitmap_construct_agg("position").alias("bitmap"))
        )

        word_starts = sequence(lit(1), lit(8 * _BLOCK_WORDS), lit(8))
        words = transform(
            word_starts,
            lambda start: conv(F.hex(substring("bitmap", start, 8)), 16, -10).cast(
                "long"
            ),
        )
        sorted_blocks = sort_array(collect_list(struct("block", words.alias("words"))))
        words_df = materialize(
            bitmaps_df.agg(flatten(sorted_blocks["words"]).alias("words"))
        )
        return cls(words_df, blocks, tuple(field.dataType for field in keys.schema))

    def may_hold(self, *key: ColumnOrName) -> Column:
        """Return a predicate that is false only if the key is definitely absent. It is never null."""
        key_cols = (
            as_column(column).try_cast(dtype)
            for column, dtype in zip(key, self.key_types, strict=True)
        )
        word_index, bits = _place(xxhash64(*key_cols), self.blocks)
        masks = (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits)
        key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        return (
            key_mask.bitwiseAND(bitwise_not(get(self.words.scalar(), word_index))) == 0
        )


def _place(key_hash: Column, blocks: int) -> tuple[Column, list[Column]]:
    word_index = shiftrightunsigned(key_hash, _WORD_SHIFT) % (blocks * _BLOCK_WORDS)
    return word_index.cast("int"), [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    ]
