"""Near-duplicate detection using SimHash and a meet-in-the-middle search for similar fingerprints.

Two fingerprints within a given Hamming radius share a variant halfway between them. Each distinct fingerprint
therefore emits its variants within half the radius, and a single shuffle groups the collisions. A variant is only
emitted by fingerprints in its own Hamming ball, which bounds the bucket size: at most 65 fingerprints for a radius
of 2, regardless of how many duplicates the corpus contains.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC 2002.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    from_json,
    isnull,
    lit,
    min_by,
    struct,
)

from wardmill.llm.corpus import (
    join_decisions,
    row_key,
    unique_column_name,
    to_utf8_bytes,
)
from wardmill.llm.tasks import make_row_udf
from wardmill.operators.components import component_roots
from wardmill.operators.lookup import lookup
from wardmill.session import get_shuffle_partitions
from wardmill.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Number of shingle hashes to unpack at a time. Unpacking uses one byte per bit.
_VOTE_BLOCK_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted. Text
    shorter than a shingle is treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BLOCK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``fingerprint``, ``hub``) edges with the same connected components as all pairs within the distance.

    Instead of expanding a bucket into all pairs, its members are linked to a hub, the member nearest the variant.
    The hub is within ``max_distance`` of both fingerprints of any pair that has the variant as its midpoint.
    """
    half_radius = (max_distance + 1) // 2
    flip_masks = [
        int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)
        for n_bits in range(half_radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), n_bits)
    ]
    flip_mask = col("flip")
    variant = col("variant")
    exploded_masks = explode(from_json(lit(str(flip_masks)), "array<bigint>")).alias(
        "flip"
    )
    # Repartition before exploding: Spark sizes tasks by input, so a few tasks would produce the much larger output.
    repartitioned = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints.sparkSession))
    )
    with_masks = repartitioned.select("fingerprint", exploded_masks)
    variants = with_masks.select(
        flip_mask.bitwiseXOR(col("fingerprint")).alias("variant"), flip_mask
    )

    bucket_window = Window.partitionBy(variant).orderBy(bit_count(flip_mask), flip_mask)
    hub_mask = first(flip_mask).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate_edges = variants.select(
        variant.bitwiseXOR(flip_mask).alias("fingerprint"),
        variant.bitwiseXOR(hub_mask).alias("hub"),
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("hub")))
    return candidate_edges.filter(hamming_distance.between(1, max_distance)).distinct()


def _assign_fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's row ``key``, ``fingerprint`` and ``group`` (its component's root fingerprint)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    simhash_udf = make_row_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = materialize(
        docs.select(
            row_key(docs).alias("key"),
            simhash_udf(to_utf8_bytes("text")).alias("fingerprint"),
        )
    )
    roots = component_roots(
        link_similar_fingerprints(fingerprints, max_distance), "fingerprint", "hub"
    )
    with_roots = lookup(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        spread_by="key",
    )
    return materialize(
        with_roots.select(
            "key", "fingerprint", coalesce("root", "fingerprint").alias("group")
        )
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0, so they share a
    component. Duplicate rows are preserved. Rows with null IDs are linked as usual, but ``component_id`` is null
    only if every ID in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    members = _assign_fingerprint_groups(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    component_ids = materialize(
        members.groupBy("group").agg(F.min("key.doc_id").alias("component_id"))
    )
    return lookup(members, component_ids, "group", spread_by="key").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by a hash of the row's values.
    """
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    canonical_keys = (
        _assign_fingerprint_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(min_key.alias("key"))
    )
    group_col = unique_column_name(docs, "group")
    return join_decisions(
        docs,
        materialize(canonical_keys.withColumnRenamed("group", "decision")),
        group_col,
    ).drop(group_col)
