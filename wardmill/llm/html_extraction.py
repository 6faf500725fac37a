"""Extract the main text of web pages using a minimum graph cut.

A logistic classifier scores each text block with its log odds of being content, which set the capacity of its source
or sink edge. Edges between adjacent blocks and between DOM siblings penalize labelling them differently. Maximum flow
then finds the optimal labelling for the whole page: a short line or single link inside the article is kept, and an
isolated sentence among the menus is dropped.

Pages are processed map-side, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, inline, length, xxhash64

from wardmill.llm.block_features import (
    FEATURES,
    extract_block_features,
    find_containers,
)
from wardmill.llm.corpus import to_utf8_bytes
from wardmill.llm.fitting import bounded_sample, fit_logistic
from wardmill.llm.min_cut import find_source_partition
from wardmill.llm.page_blocks import Block, Element, split_page
from wardmill.llm.tasks import make_row_udf
from wardmill.sources.scratch import materialize

# Prior weight of each classifier feature, in log odds, before any training.
PRIOR_WEIGHTS = {
    "bias": -3.8,
    "log_words": 0.6,
    "link_share": -8.0,
    "ends_sentence": 0.4,
    "is_paragraph": 0.4,
    "is_title": 2.5,
    "in_main_region": 4.9,
    "unlike_main_text": -6.0,
    "marked_content": 3.0,
    "marked_boilerplate": -20.0,
}
_MARKUP_FEATURES = ("marked_content", "marked_boilerplate")

# Penalties, in log odds, for labelling two blocks differently. The adjacency cost decays with squared DOM distance.
# The sibling cost applies to a block and the previous one under the same parent, even if they are not adjacent.
ADJACENCY_COST = 1.2
SIBLING_COST = 0.8

# Scale factor for converting log odds to integer edge capacities.
_COST_SCALE = 100


def _smoothness_edges(
    blocks: list[Block], elements: list[Element]
) -> Iterator[tuple[int, int, int]]:
    containers = find_containers(elements)
    last_index_by_parent: dict[Element, int] = {}
    for index, block in enumerate(blocks):
        parent = containers[block.element]
        if index:
            distance = (
                1
                if last_index_by_parent.get(parent) == index - 1
                else max(block.steps - 1, 2)
            )
            yield index - 1, index, round(_COST_SCALE * ADJACENCY_COST / distance**2)
        if parent in last_index_by_parent:
            yield last_index_by_parent[parent], index, round(_COST_SCALE * SIBLING_COST)
        last_index_by_parent[parent] = index


def main_text(markup: bytes, weights: Mapping[str, float] = PRIOR_WEIGHTS) -> str:
    """Return the text of the blocks on the content side of the cut, joined by single spaces."""
    blocks, elements = split_page(markup.decode("utf-8-sig", errors="replace"))
    log_odds = extract_block_features(blocks, elements) @ [
        weights[name] for name in FEATURES
    ]
    content_indices = find_source_partition(
        np.rint(_COST_SCALE * log_odds).astype(int).tolist(),
        _smoothness_edges(blocks, elements),
    )
    return " ".join(blocks[index].text for index in sorted(content_indices))


def _extract_training_examples(markup: bytes) -> list[tuple[bool, list[float]]]:
    """Build training examples from blocks labelled by their markup, zeroing markup features to avoid label leakage."""
    features = extract_block_features(
        *split_page(markup.decode("utf-8-sig", errors="replace"))
    )
    markup_columns = [FEATURES.index(name) for name in _MARKUP_FEATURES]
    in_article, is_boilerplate = (features[:, markup_columns] == 1).T
    features[:, markup_columns] = 0
    has_label = in_article | is_boilerplate
    return list(
        zip((~is_boilerplate[has_label]).tolist(), features[has_label].tolist())
    )


def fit_block_classifier(
    pages: DataFrame, *, sample_pages: int = 1000, sample_blocks: int = 20_000
) -> dict[str, float]:
    """Fit the classifier to a crawl, using semantic markup as weak labels to generalise to pages without it.

    Blocks in an article element are labelled content, and those in menus, footers and similar are labelled
    boilerplate. Training uses at most ``sample_blocks`` blocks from at most ``sample_pages`` pages. The weights are
    regularized towards ``PRIOR_WEIGHTS``, which is also the result if no block is labelled.
    """
    examples_udf = make_row_udf(
        pages.sparkSession,
        _extract_training_examples,
        "array<struct<is_content: boolean, features: array<double>>>",
    )
    sampled_ids = bounded_sample(
        pages.select("page_id"), xxhash64("page_id"), sample_pages
    )
    sampled = pages.select("page_id", "html").join(
        broadcast(sampled_ids), "page_id", "left_semi"
    )
    blocks = materialize(
        sampled.select("page_id", inline(examples_udf(to_utf8_bytes("html"))))
    )
    examples = sorted(
        bounded_sample(blocks, xxhash64(*blocks.columns), sample_blocks).collect()
    )
    features = np.array([row.features for row in examples]).reshape(-1, len(FEATURES))
    labels = np.array([row.is_content for row in examples], float)
    # Pages from one site share a template, so weight the whole sample as only a few independent blocks.
    sample_weights = np.full(len(labels), 10 / max(len(labels), 10))
    prior = np.array([PRIOR_WEIGHTS[name] for name in FEATURES])
    return dict(
        zip(
            FEATURES,
            fit_logistic(
                features, labels, sample_weights, prior=prior, stiffness=1.0
            ).tolist(),
        )
    )


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract the main text from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order by
    single spaces. Malformed HTML is repaired much as a browser would. Null or empty pages, and pages without content,
    produce an empty string. Each input row produces one output row, regardless of its id and url; other columns are
    ignored.
    """
    extract_udf = make_row_udf(
        pages.sparkSession, partial(main_text, weights=dict(weights)), "string"
    )
    extracted = pages.select(
        "page_id", "url", extract_udf(to_utf8_bytes("html")).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
