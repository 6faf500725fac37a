"""A Bloom filter over 64-bit hashes, built with Spark and queried in vectorised batches within tasks.

There are no false negatives, so a task can safely drop rejected keys before a join. The filter size is capped:
more keys raise the false positive rate, which adds work but does not affect results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardmill.llm.tasks import Batches, iter_rows, map_partitions, to_batches

# Each slot is 64 bits, so the filter is at most 16 MB.
MAX_SLOTS = 1 << 21

# A key's three lowest 6-bit groups each select a bit within a slot. The higher bits select the slot.
_BIT_SHIFTS = 0, 6, 12
_SLOT_SHIFT = 18

# Each task builds a partial filter. The partial filters are merged in blocks of this many slots.
_BLOCK_SLOTS = 1 << 15
_BLOCKS_SCHEMA = pa.schema({"start": pa.int32(), "slots": pa.binary()})


@dataclass(frozen=True)
class BloomFilter:
    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        slots = np.zeros(min(MAX_SLOTS, 1 << (df.count() // 2).bit_length()), np.int64)
        keys = df.select(column).coalesce(
            df.sparkSession.sparkContext.defaultParallelism
        )
        blocks = map_partitions(
            keys, partial(_build_filter_blocks, len(slots)), _BLOCKS_SCHEMA
        )
        for start, block in map_partitions(
            blocks.repartition("start"), _merge_filter_blocks, _BLOCKS_SCHEMA
        ).collect():
            slots[start : start + _BLOCK_SLOTS] = np.frombuffer(block, np.int64)
        return cls(slots)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot_indices, masks = _slots_and_masks(keys, len(self.slots))
        return (self.slots[slot_indices] & masks) == masks


def _slots_and_masks(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's slot index and bit mask for a filter with ``size`` slots."""
    masks = reduce(
        np.bitwise_or, (1 << ((keys >> shift) & 63) for shift in _BIT_SHIFTS)
    )
    return (keys >> _SLOT_SHIFT) & (size - 1), masks


def _build_filter_blocks(size: int, batches: Batches) -> Batches:
    slots = np.zeros(size, np.int64)
    for batch in batches:
        np.bitwise_or.at(slots, *_slots_and_masks(batch[0].to_numpy(), size))
    starts = range(0, size, _BLOCK_SLOTS)
    return to_batches(
        ((start, slots[start : start + _BLOCK_SLOTS].tobytes()) for start in starts),
        _BLOCKS_SCHEMA,
    )


def _merge_filter_blocks(batches: Batches) -> Batches:
    blocks = {}
    for start, block in iter_rows(batches):
        blocks[start] = blocks.get(start, 0) | np.frombuffer(block, np.int64)
    return to_batches(
        ((start, block.tobytes()) for start, block in blocks.items()), _BLOCKS_SCHEMA
    )
