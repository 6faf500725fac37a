from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    ascii_lower,
    create_df,
    random_text,
    split_on_whitespace,
    stored,
    with_clashing_columns,
)
from tests.support import rows
from wardmill.llm.jobs import run_near_duplicates
from wardmill.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\x0b",
        "One",
        "one  TWO",
        "a b c d",
        "É\xa0é x\x1cy z z z z",
        random_text(1, 70_000),
    ],
    ids=range(7),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize("radius", range(5))
def test_connected_components_match_all_pairs_comparison(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, -1, -(2**63)]
    while len(fingerprints) < 90:
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7))
        )
        fingerprints.append(
            int.from_bytes((flipped & UINT64_MASK).to_bytes(8), signed=True)
        )
    similar_pairs = {
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= radius
    }
    edges = rows(
        link_similar_fingerprints(
            create_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
            radius,
        )
    )
    assert all(edge in similar_pairs or edge[::-1] in similar_pairs for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_sample_document_groups_match_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    texts = stored(sf_dir, "documents", "doc_id", "text")
    fingerprints = {
        doc_id: fingerprint(text.encode()) & UINT64_MASK for doc_id, text in texts
    }
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (src, dst)
        for src in fingerprints
        for dst in ids[np.bitwise_count(values ^ fingerprints[src]) <= 2].tolist()
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    assert rows(run_near_duplicates(spark, sf_dir)) == sorted(expected)


def test_handles_nulls_duplicate_rows_skew_and_extra_columns(spark, any_plan):
    skewed_text = random_text(1, 50)
    duplicate_text = random_text(2, 50)
    null_id_text = random_text(3, 50)
    records = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, duplicate_text),
        (None, null_id_text),
    ]
    docs = with_clashing_columns(
        create_df(spark, records + [(doc_id, skewed_text) for doc_id in range(10, 110)])
    )
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id") == [
        *[(1, 1), (2, 1), (3, 3), (3, 3)],
        *[(doc_id, 10) for doc_id in range(10, 110)],
        *[(None, 3), (None, None)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text", "group") == [
        (doc_id, text, "mine")
        for doc_id, text in [
            (1, None),
            (3, duplicate_text),
            (10, skewed_text),
            (None, null_id_text),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(near_duplicate_groups(create_df(spark, [])))
        == rows(drop_near_duplicates(create_df(spark, [])))
        == []
    )
