"""Approximate maximum inner product search using an inverted file (IVF) index with adaptive dimension scans.

Each vector is assigned to the inverted list of its nearest centroid. Lists are stored in bounded-size slices, so a
skewed list is spread across many tasks. Queries probe lists in rounds, highest-scoring first: each round raises the
score threshold that candidates must beat, which lets the next round prune more of them.

Each task scans one tile (a few slices) against a bounded group of queries. A query is shuffled to a tile once per
round, however many lists it probes there. Only the rotation, the centroids and the recall sample are broadcast.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardmill.llm.dimension_scan import IndexSlice, SphereTransform, scan_slice
from wardmill.llm.fitting import bounded_sample
from wardmill.llm.tasks import Batches, map_partitions
from wardmill.sources.scratch import materialize

_log = logging.getLogger(__name__)

_BATCH_ROWS = 512
_PROBE_GROWTH_FACTOR = 16
_CENTROID_SAMPLES = 16

_VECTOR_FIELDS = {"vec_id": pa.int64(), "vector": pa.list_(pa.float64())}
_ASSIGNED_SCHEMA = pa.schema({**_VECTOR_FIELDS, "list": pa.int64()})
_VISIT_TYPE = pa.struct(
    {"first_tile": pa.int64(), "last_tile": pa.int64(), "lists": pa.list_(pa.int64())}
)
_ROUTED_SCHEMA = pa.schema(
    {**_VECTOR_FIELDS, "floor": pa.float64(), "visits": pa.list_(_VISIT_TYPE)}
)
_RESULTS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "list": pa.int64(),
    }
)
_SLICES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("list", "tile"), pa.int64()),
        **dict.fromkeys(("ids", "earlier_copies"), pa.list_(pa.int64())),
        "vectors": pa.binary(),
        "blocks": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class _CoarseQuantizer:
    space: SphereTransform
    centroids: np.ndarray

    def by_promise(self, queries: np.ndarray) -> np.ndarray:
        """Return all list ids for each query, sorted by the mean score of their vectors in descending order."""
        return np.argsort(
            -self.space.place_queries(queries) @ self.centroids.T, axis=1, kind="stable"
        )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``slices`` has one row per list slice, and ``tiles`` holds each list's first and last tile."""

    lists: Broadcast
    tiles: np.ndarray
    slices: DataFrame


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (cast to doubles) for the valid rows.

    A row is valid if its id is not null and its ``embedding`` has only finite values, at least one of them nonzero.
    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_vectors = vectors.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions``. Query-only dimensions never affect a score."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    offsets = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [(chunk @ centroids.T - offsets).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int, seed: int) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct points until an iteration reduces inertia by 0.1% or less."""
    points = np.random.default_rng(seed).permutation(np.unique(points, axis=0))
    centroids = points[:num_centroids].copy()
    prev_inertia = math.inf
    while True:
        nearest = _nearest_centroids(points, centroids)
        inertia = np.square(points - centroids[nearest]).sum()
        if not inertia < 0.999 * prev_inertia:
            return centroids
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[sizes > 0], prev_inertia = (
            sums[sizes > 0] / sizes[sizes > 0, None],
            inertia,
        )


def _assign_tiles(list_sizes: Sequence[int], tile_capacity: int) -> np.ndarray:
    """Return each list's first and last tile. Small lists share a tile, and large lists get several dedicated ones."""
    tile_ranges, last_tile, remaining = [], -1, -1
    for list_size in list_sizes:
        first_tile = last_tile
        if list_size > remaining:
            first_tile = last_tile + 1
            last_tile = last_tile + max(math.ceil(list_size / tile_capacity), 1)
            remaining = tile_capacity
        remaining -= list_size
        tile_ranges.append((first_tile, last_tile))
    return np.array(tile_ranges)


def build_index(
    embeddings: DataFrame,
    *,
    sample_rows: int = 32_768,
    slice_rows: int = 2048,
    tile_slices: int = 8,
    block_dimensions: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index the rows accepted by ``select_valid_vectors``. Only ``vec_id`` and ``embedding`` are read.

    For n rows, about sqrt(n) centroids are fitted on at most ``sample_rows`` vectors. Shorter vectors are
    zero-padded. If there are no valid rows, the index is empty and searches return no results.
    """
    spark = embeddings.sparkSession
    vectors = materialize(select_valid_vectors(embeddings))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    num_vectors, dimensions, max_norm = vectors.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    space = SphereTransform.random(
        dimensions or 1, max_norm or 1.0, block_dimensions, seed
    )
    sample = bounded_sample(
        vectors, xxhash64("vec_id", lit(seed)), sample_rows
    ).toArrow()["vector"]
    points = space.place_vectors(
        _to_matrix(sample, space.dimensions) if num_vectors else np.ones((1, 1))
    )
    num_centroids = max(
        min(math.isqrt(num_vectors), sample_rows // _CENTROID_SAMPLES), 1
    )
    lists = spark.sparkContext.broadcast(
        _CoarseQuantizer(space, _fit_kmeans(points, num_centroids, seed))
    )

    assigned = map_partitions(
        vectors, partial(_assign_to_lists, lists), _ASSIGNED_SCHEMA
    )
    counts_by_list = dict(assigned.groupBy("list").count().collect())
    list_sizes = np.array(
        [
            counts_by_list.get(list_id, 0)
            for list_id in range(len(lists.value.centroids))
        ]
    )
    tiles = _assign_tiles(list_sizes, slice_rows * tile_slices)
    layout_columns = np.arange(len(list_sizes)), -(-list_sizes // slice_rows), *tiles.T
    layout = spark.createDataFrame(
        pa.table(
            list(layout_columns), names=["list", "slices", "first_tile", "last_tile"]
        )
    )
    sliced = (
        assigned.join(broadcast(layout), "list")
        .withColumn("slice", pmod(xxhash64("vec_id"), "slices"))
        .withColumn("tile", expr("first_tile + slice % (last_tile - first_tile + 1)"))
        .select(*assigned.columns, "slice", "tile")
    )
    serialized_slices = sliced.groupBy("list", "slice").applyInArrow(
        lambda rows: _serialize_slice(lists, rows), from_arrow_schema(_SLICES_SCHEMA)
    )
    return VectorIndex(lists, tiles, materialize(serialized_slices))


def _assign_to_lists(lists: Broadcast, batches: Batches) -> Batches:
    space = lists.value.space
    centroids = lists.value.centroids
    for batch in _split_batches(batches):
        nearest = _nearest_centroids(
            space.place_vectors(_to_matrix(batch["vector"], space.dimensions)),
            centroids,
        )
        yield pa.record_batch([*batch.columns, nearest], schema=_ASSIGNED_SCHEMA)


def _serialize_slice(lists: Broadcast, rows: pa.Table) -> pa.Table:
    space = lists.value.space
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"], space.dimensions)
    duplicate_counts: dict[bytes, int] = {}
    earlier_copies = []
    for vector in map(np.ndarray.tobytes, vectors):
        duplicate_counts[vector] = duplicate_counts.get(vector, -1) + 1
        earlier_copies.append(duplicate_counts[vector])
    blocks = [
        block.tobytes() for block in space.column_blocks(space.place_vectors(vectors))
    ]
    list_and_tile = rows["list"][0].as_py(), rows["tile"][0].as_py()
    record = (
        *list_and_tile,
        rows["vec_id"].to_numpy(),
        earlier_copies,
        vectors.tobytes(),
        blocks,
    )
    return pa.table([[value] for value in record], schema=_SLICES_SCHEMA)


def _deserialize_slices(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, IndexSlice]]:
    for list_id, ids, earlier_copies, vectors, blocks in zip(
        *rows.select(["list", *IndexSlice._fields]).columns
    ):
        shape = len(ids), -1
        column_blocks = [
            np.frombuffer(block.as_py(), np.float32).reshape(shape) for block in blocks
        ]
        original_vectors = np.frombuffer(vectors.as_py()).reshape(shape)
        yield list_id.as_py(), IndexSlice(
            ids.values.to_numpy(),
            earlier_copies.values.to_numpy(),
            original_vectors,
            column_blocks,
        )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per query, deduplicated because rounding can swap tied lists between probe rounds."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return materialize(
        candidates.withColumn("rank", rank).where(col("rank") <= k).distinct()
    )


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 256,
) -> int:
    """Return the minimum number of probes that reaches the target ``recall`` on a sample of the queries.

    ``queries`` must come from ``select_valid_vectors``. Ground truth is computed by a brute-force scan of the index.
    """
    quantizer = index.lists.value
    sample = bounded_sample(queries, xxhash64("vec_id"), sample_queries).toArrow()
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample["vector"], quantizer.space.dimensions)
    scan_all = partial(_scan_exhaustively, index.lists, ids, vectors, k)
    ground_truth = (
        _top_k_per_query(map_partitions(index.slices, scan_all, _RESULTS_SCHEMA), k)
        .select("query_id", "list")
        .collect()
    )
    list_ranks = dict(zip(ids.tolist(), quantizer.by_promise(vectors).argsort(axis=1)))
    required_probes = sorted(
        int(list_ranks[query_id][list_id]) + 1 for query_id, list_id in ground_truth
    ) or [1]
    probes = required_probes[max(math.ceil(recall * len(required_probes)), 1) - 1]
    _log.info(
        "%d of %d lists hold %.0f%% of the true neighbours",
        probes,
        len(quantizer.centroids),
        100 * recall,
    )
    return probes


@dataclass(frozen=True)
class _Scanner:
    """Scans slices for a task's queries, raising a query's threshold in ``floors`` when a slice gives ``k`` results."""

    space: SphereTransform
    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    k: int
    confidence: float

    def scan(
        self, list_id: int, index_slice: IndexSlice, query_indices: np.ndarray
    ) -> Batches:
        """Yield matches from one slice of list ``list_id`` for the queries at ``query_indices``."""
        for start in range(0, len(query_indices), _BATCH_ROWS):
            batch_indices = query_indices[start : start + _BATCH_ROWS]
            ids = self.ids[batch_indices]
            vectors = self.vectors[batch_indices]
            thresholds = self.floors[batch_indices]
            rows, neighbour_ids, scores = scan_slice(
                self.space,
                index_slice,
                ids,
                vectors,
                thresholds,
                self.k,
                self.confidence,
            )
            kth_indices = np.flatnonzero(
                np.arange(len(rows)) - np.searchsorted(rows, rows) == self.k - 1
            )
            self.floors[batch_indices[rows[kth_indices]]] = scores[kth_indices]
            yield pa.record_batch(
                [ids[rows], neighbour_ids, scores, np.full(len(rows), list_id)],
                schema=_RESULTS_SCHEMA,
            )


def _scan_exhaustively(
    lists: Broadcast, ids: np.ndarray, queries: np.ndarray, k: int, batches: Batches
) -> Batches:
    scanner = _Scanner(
        lists.value.space, ids, queries, np.full(len(ids), -np.inf), k, math.inf
    )
    for list_id, index_slice in (
        entry for batch in batches for entry in _deserialize_slices(batch)
    ):
        yield from scanner.scan(list_id, index_slice, np.arange(len(ids)))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    probes: int | None = None,
    confidence: float = 2.1,
    group_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries need ``vec_id`` and ``embedding``, are validated like indexed rows, and never match their own id. The score
    is the double-precision inner product of the original vectors, with ties broken by ascending id. ``probes`` is the
    number of lists to scan; if omitted, it is calibrated against brute force to reach ``recall``. Queries that still
    have fewer than ``k`` results fall back to scanning all remaining lists. A higher ``confidence`` delays pruning.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    queries = materialize(select_valid_vectors(queries))
    groups = max(math.ceil(queries.count() / group_rows), 1)
    probes = probes or probes_for_recall(index, queries, k, recall)
    run_round = partial(
        _run_probe_round, index, groups=groups, k=k, confidence=confidence
    )

    def with_thresholds(top_k: DataFrame) -> DataFrame:
        kth_scores = top_k.where(col("rank") == k).select(
            col("query_id").alias("vec_id"), col("score").alias("floor")
        )
        return queries.join(kth_scores, "vec_id", "left").fillna({"floor": -math.inf})

    top_k, num_probed = (
        _top_k_per_query(
            run_round(queries.withColumn("floor", lit(-math.inf)), slice(1)), k
        ),
        1,
    )
    while num_probed < probes:
        probe_ranks = slice(
            num_probed, num_probed := min(num_probed * _PROBE_GROWTH_FACTOR, probes)
        )
        top_k = _top_k_per_query(
            run_round(with_thresholds(top_k), probe_ranks).unionByName(
                top_k.drop("rank")
            ),
            k,
        )
    if not (
        incomplete_queries := with_thresholds(top_k).where(col("floor") == -math.inf)
    ).isEmpty():
        top_k = _top_k_per_query(
            run_round(incomplete_queries, slice(num_probed, None)).unionByName(
                top_k.drop("rank")
            ),
            k,
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _run_probe_round(
    index: VectorIndex,
    queries: DataFrame,
    turns: slice,
    *,
    groups: int,
    k: int,
    confidence: float,
) -> DataFrame:
    """Find candidates scoring above each query's ``floor`` in the ``turns`` range of its ranked lists."""
    lists = index.lists
    routed = map_partitions(
        queries, partial(_route_queries, lists, index.tiles, turns), _ROUTED_SCHEMA
    )
    probes = (
        routed.select("vec_id", "vector", "floor", inline("visits"))
        .withColumn("tile", explode(sequence("first_tile", "last_tile")))
        .select(
            "tile",
            pmod(F.hash("vec_id"), groups).alias("group"),
            "vec_id",
            "vector",
            "floor",
            "lists",
        )
    )
    replicated_slices = index.slices.withColumn(
        "group", explode(sequence(lit(0), lit(groups - 1)))
    )

    def scan_tile(serialized_slices: pa.Table, query_group: pa.Table) -> pa.Table:
        space = lists.value.space
        probed_lists = query_group["lists"].combine_chunks()
        query_indices = probed_lists.value_parent_indices().to_numpy()
        list_ids = probed_lists.flatten().to_numpy()
        ids, thresholds = (np.array(query_group[name]) for name in ("vec_id", "floor"))
        scanner = _Scanner(
            space,
            ids,
            _to_matrix(query_group["vector"], space.dimensions),
            thresholds.copy(),
            k,
            confidence,
        )
        results = (
            scanner.scan(list_id, index_slice, query_indices[list_ids == list_id])
            for list_id, index_slice in _deserialize_slices(serialized_slices)
        )
        return pa.Table.from_batches(chain.from_iterable(results), _RESULTS_SCHEMA)

    cogroup_keys = "tile", "group"
    return (
        replicated_slices.groupBy(*cogroup_keys)
        .cogroup(probes.groupBy(*cogroup_keys))
        .applyInArrow(scan_tile, from_arrow_schema(_RESULTS_SCHEMA))
    )


def _route_queries(
    lists: Broadcast, tiles: np.ndarray, turns: slice, batches: Batches
) -> Batches:
    """Add a ``visits`` column with the ``turns`` range of each query's ranked lists, grouped by tile range."""
    for batch in _split_batches(batches):
        probed_lists = np.sort(
            lists.value.by_promise(
                _to_matrix(batch["vector"], lists.value.space.dimensions)
            )[:, turns]
        )
        is_new_tile = np.diff(tiles[probed_lists, 0], prepend=-1) != 0
        lists_by_tile = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_new_tile), probed_lists.size),
            probed_lists.ravel(),
        )
        visits = pa.StructArray.from_arrays(
            [*tiles[probed_lists[is_new_tile]].T, lists_by_tile], type=_VISIT_TYPE
        )
        visits_by_query = pa.ListArray.from_arrays(
            np.append(0, is_new_tile.sum(axis=1).cumsum()), visits
        )
        yield pa.record_batch([*batch.columns, visits_by_query], schema=_ROUTED_SCHEMA)
