from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size

from tests.llm.support import create_df, stored, with_clashing_columns
from tests.support import rows
from wardmill.llm.dimension_scan import SphereTransform, prune_candidate_pairs
from wardmill.llm.jobs import run_nearest_neighbours
from wardmill.llm.neighbours import build_index, search

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = []
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def compute_recall(actual, expected):
    """Compute recall, counting a neighbour as a hit only if its score matches exactly."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_first_block_prunes_distant_candidates_and_keeps_close_ones():
    rng = np.random.default_rng(0)
    transform = SphereTransform.random(127, 1.0, 32, seed=0)
    query = rng.standard_normal((1, 127))
    vectors = np.vstack(
        [query + 0.7 * rng.standard_normal((20, 127)), rng.standard_normal((2000, 127))]
    )
    points = transform.place_vectors(vectors / np.linalg.norm(vectors, axis=1)[:, None])
    radius = (
        np.square(points[:20] - transform.place_queries(query)).sum(axis=1).max() + 1e-5
    )
    query_blocks = transform.column_blocks(transform.place_queries(query))
    blocks = transform.column_blocks(points)
    assert prune_candidate_pairs(query_blocks, blocks, np.array([radius]), 2.1)[
        1
    ].tolist() == list(range(20))

    # Make the remaining blocks equal to the query's, so only the check after the first block can prune a candidate.
    blocks[1:] = [np.repeat(block, len(points), axis=0) for block in query_blocks[1:]]
    with_pruning, without_pruning = (
        len(prune_candidate_pairs(query_blocks, blocks, np.array([radius]), c)[1])
        for c in (2.1, math.inf)
    )
    assert with_pruning < 60 and without_pruning > 500


def test_recall_on_clusters_with_unequal_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((30, 48))[
        rng.integers(30, size=3000)
    ] + 0.5 * rng.standard_normal((3000, 48))
    vectors = dict(enumerate((matrix * rng.uniform(0.5, 2, (3000, 1))).tolist()))
    df = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    actual = rows(
        search(
            build_index(df, sample_rows=1000),
            df.filter("vec_id % 5 = 0"),
            10,
            group_rows=200,
        )
    )
    assert len(actual) == 6000
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, range(0, 3000, 5), 10))
        >= 0.9
    )


def test_duplicate_vectors_are_split_across_slices_and_ties_break_by_smallest_id(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    vectors = {
        n: [0.1, 0.7, 0.3] if n % 2 else rng.uniform(-0.5, 0.5, 3).tolist()
        for n in range(400)
    }
    df = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(df, slice_rows=20)
    assert index.slices.selectExpr("max(size(ids)) < 50", "sum(size(ids))").first() == (
        True,
        400,
    )
    assert rows(
        search(index, df.filter("vec_id < 12"), 5, probes=400)
    ) == brute_force_neighbours(vectors, range(12), 5)


def test_small_lists_share_a_tile_and_skewed_list_spans_multiple_tiles(spark):
    rng = np.random.default_rng(3)
    vectors = {
        n: rng.standard_normal(4).tolist() if n % 3 else [1.0, 2.0, 0.5, 0.0]
        for n in range(600)
    }
    df = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(df, slice_rows=20, tile_slices=3)
    tiles = index.slices.groupBy("tile").agg(
        F.sum(size("ids")).alias("rows"), collect_set("list").alias("lists")
    )
    _, sizes, lists = zip(*tiles.collect())
    assert sum(sizes) == 600 and max(sizes) < 100 and max(map(len, lists)) > 1
    actual = search(index, df.filter("vec_id < 30"), 5, probes=600, group_rows=16)
    assert rows(actual) == brute_force_neighbours(vectors, range(30), 5)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-3.0, 1.0], 3: [1e30, 1e-30], 4: [0.0, -2.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    records = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (5, [2.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(create_df(spark, records, EMBEDDINGS_SCHEMA))
    valid_vectors[5] = [2.0, 0.0]
    assert rows(search(build_index(df), df, 20, probes=1)) == brute_force_neighbours(
        valid_vectors, valid_vectors, 20
    )


@pytest.mark.parametrize("records", [[], [(1, None)], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, records):
    df = create_df(spark, records, EMBEDDINGS_SCHEMA)
    assert rows(search(build_index(df), df, 3)) == []


def test_recall_on_sample_embeddings(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    vectors = dict(stored(sf_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = rows(run_nearest_neighbours(spark, sf_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.9
