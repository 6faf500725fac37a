"""The shape of a probabilistic suffix tree, and how a task walks it for many tokens at once.

A symbol is the 64-bit hash of a word. A context is a run of symbols, and its parent is that run without its
oldest symbol, so the way down from the root reads a token's history backwards. A context is known by a hash of its
run, which a task computes from the text alone, without holding the tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftrightunsigned

# The hash of the empty context.
ROOT = 0

# Ends a text, and is no word's symbol. As the oldest symbol of a context it stands for the start of one.
END = int(np.uint64(xxhash.xxh3_64_intdigest(b" ")).view(np.int64))

# A walk holds a few dozen arrays with a number for each token of a chunk.
CHUNK_BYTES = 1 << 18

# Words up to this length are hashed all together, eight bytes at a time, and longer ones one by one.
_SHORT_WORD_BYTES = 48

# Follows each text of a chunk, as a word that keeps the place of its end.
_END_MARKER = b" . "


def _splitmix64_finalize(numbers: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64 (Steele, Lea and Flood, 2014), which maps no two numbers to the same."""
    for bits, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ (numbers >> bits)) * np.uint64(factor)
    return numbers ^ (numbers >> 31)


def _hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hash of each of these words. The text must go on for seven bytes after the last."""
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=1)

    def piece(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        return eights[places] << (64 - 8 * np.minimum(left, 8)).view(np.uint64)

    hashes = _splitmix64_finalize(
        piece(starts, lengths) + lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )
    words = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT_WORD_BYTES, 8):
        hashes[words] = _splitmix64_finalize(
            hashes[words] ^ piece(starts[words] + done, lengths[words] - done)
        )
        words = words[lengths[words] > done + 8]
    spans = zip(starts[words].tolist(), lengths[words].tolist())
    hashes[words] = np.fromiter(
        (xxhash.xxh3_64_intdigest(text[at : at + size]) for at, size in spans),
        np.uint64,
    )
    return hashes.view(np.int64)


def encode_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of symbols, and all of them: words between ASCII white space, A to Z lowered, and the end."""
    joined = (b" " + _END_MARKER.join([*texts, b" " * 7])).lower()
    codes = np.frombuffer(joined, np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    symbols = _hash_words(joined, starts, edges[1::2] - edges[::2])
    ends = starts.searchsorted(
        np.cumsum([len(text) + len(_END_MARKER) for text in texts])
    )
    symbols[ends - 1] = END
    return np.diff(ends, prepend=0), symbols


class Chunk(NamedTuple):
    """Whole documents, with their symbols laid end to end."""

    doc_ids: list[int | None]
    sizes: np.ndarray
    symbols: np.ndarray


def iter_chunks(documents: Iterable[tuple[int | None, bytes]]) -> Iterator[Chunk]:
    """About ``CHUNK_BYTES`` of text at a time."""
    documents = iter(documents)
    while True:
        doc_ids, texts, size = [], [], 0
        while size < CHUNK_BYTES and (document := next(documents, None)):
            doc_ids.append(document[0])
            texts.append(document[1])
            size += len(texts[-1]) + len(_END_MARKER)
        if not texts:
            return
        yield Chunk(doc_ids, *encode_texts(texts))


def extended(contexts: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
    """The hash of each context with a symbol appended. A xorshift step (Marsaglia, 2003) makes their order count."""
    mixed = contexts.view(np.uint64)
    for shift, bits in ((np.left_shift, 13), (np.right_shift, 7), (np.left_shift, 17)):
        mixed = mixed ^ shift(mixed, bits)
    return mixed.view(np.int64) ^ symbols


def extend_context_column(context: Column, symbol: Column | int) -> Column:
    """The same hash as ``extended``, for the rows of a table."""
    for shift, bits in ((shiftleft, 13), (shiftrightunsigned, 7), (shiftleft, 17)):
        context = context.bitwiseXOR(shift(context, bits))
    return context.bitwiseXOR(symbol)


def iter_context_hashes(symbols: np.ndarray, max_depth: int) -> Iterator[np.ndarray]:
    """For each depth from 0, the hash of the run of so many symbols before each place.

    A chunk closes with an end, which its first token wraps around to. Runs that reach back beyond an end are hashed
    like any other, but no tree holds them.
    """
    contexts = np.full(len(symbols), ROOT, np.int64)
    yield contexts
    for _ in range(max_depth):
        contexts = np.roll(extended(contexts, symbols), 1)
        yield contexts
