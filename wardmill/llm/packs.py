"""Shuffling records of a few numbers in packs, because a row for each would cost far more than the numbers do.

A record's shard follows from its 64-bit hash. A pack is one row with an Arrow batch of records for one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wardmill.llm.tasks import Batches, iter_rows, map_partitions

PACKS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "kind": pa.int32(), "records": pa.binary()}
)

# A task works on about this many records at a time.
_BATCH_RECORDS = 1 << 19


def shard_count(at_least: int) -> int:
    """The next power of two, so that a hash's lowest bits are its shard."""
    return 1 << (max(at_least, 1) - 1).bit_length()


def repartition_by_shard(packs: DataFrame, shards: int) -> DataFrame:
    """A partition for each shard."""
    return packs.repartitionById(shards, "shard")


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], at_least: int = _BATCH_RECORDS
) -> Batches:
    """The same records in fewer batches."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        if (size := size + len(batch)) >= at_least:
            batch, held, size = pa.concat_batches(held), [], 0
            yield batch
    if size:
        yield pa.concat_batches(held)


@dataclass(frozen=True)
class RecordType:
    """A kind of record. The first ``keys`` columns identify one, and ``hash_of`` turns them into a hash."""

    schema: pa.Schema
    kind: int = 0
    keys: int = 1
    hash_of: Callable[..., np.ndarray] = np.asarray

    def of(self, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(columns), schema=self.schema)

    def _hashes(self, records: pa.RecordBatch) -> np.ndarray:
        return self.hash_of(
            *(column.to_numpy() for column in records.columns[: self.keys])
        )

    def summed(self, records: pa.RecordBatch) -> pa.RecordBatch:
        """One record for each key, with the sums of the other columns."""
        codes, hashes = pd.factorize(self._hashes(records))
        place_of = np.empty_like(hashes)
        place_of[codes] = np.arange(len(codes))
        columns = [column.to_numpy() for column in records.columns]
        sums = [
            np.bincount(codes, column).astype(column.dtype)
            for column in columns[self.keys :]
        ]
        return self.of(*(column[place_of] for column in columns[: self.keys]), *sums)

    def packed(self, shards: int, batches: Iterable[pa.RecordBatch]) -> Batches:
        """Each batch as a pack for every shard that it has records for. In a pack they keep their order."""
        for records in batches:
            shard_of = (self._hashes(records) & (shards - 1)).astype(
                np.min_scalar_type(shards)
            )
            ordered, sizes = records.take(shard_of.argsort(kind="stable")), np.bincount(
                shard_of
            )
            used, starts = np.flatnonzero(sizes).tolist(), sizes.cumsum() - sizes
            packs = [
                ordered.slice(starts[shard], sizes[shard]).serialize().to_pybytes()
                for shard in used
            ]
            yield pa.record_batch(
                [used, [self.kind] * len(used), packs], schema=PACKS_SCHEMA
            )

    def totals(self, packs: DataFrame, shards: int) -> DataFrame:
        """A plain row for each key in the packs, with the sums of the other columns."""
        return map_partitions(
            repartition_by_shard(packs, shards), self._add_up, self.schema
        )

    def subtotals(self, packs: DataFrame, shards: int) -> DataFrame:
        """The same sums as ``totals``, still in packs, so that more can be added to them."""

        def add_up(own: Batches) -> Batches:
            for total in self._add_up(own):
                yield from self.packed(
                    shards, pa.table(total).to_batches(_BATCH_RECORDS)
                )

        return map_partitions(repartition_by_shard(packs, shards), add_up, PACKS_SCHEMA)

    def _add_up(self, packs: Batches) -> Batches:
        total = []
        for _, batches in unpack_records(packs, self):
            for records in coalesce_batches(batches, 4 * _BATCH_RECORDS):
                total = [
                    self.summed(
                        pa.concat_batches([*total, records]) if total else records
                    )
                ]
        yield from total


def unpack_records(
    packs: Batches, *kinds: RecordType
) -> Iterator[tuple[RecordType, Batches]]:
    """Each run of packs of one kind, as that kind and its records."""
    by_number = {records.kind: records for records in kinds}
    for number, run in groupby(iter_rows(packs), itemgetter(1)):
        records = by_number[number]
        yield records, (
            pa.ipc.read_record_batch(pack, records.schema) for *_, pack in run
        )
