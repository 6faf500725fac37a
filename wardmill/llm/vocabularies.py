"""Token counting using the vocabulary file of a pretrained tokenizer."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that GPT-2-style byte-level BPE uses to split text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long pieces bypass tiktoken, which takes quadratic time on them and can overflow its stack.
_LONG_PIECE_THRESHOLD = 4096
_CHAR_CLASS_RUN = regex.compile(r"\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++|\s++")


@dataclass
class Vocabulary:
    """A tokenizer stored as its file contents, so executors do not need access to the file."""

    kind: str
    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load ``.tiktoken`` ranks, a Hugging Face ``.json`` tokenizer or a SentencePiece ``.model``.

        Defaults to ``DEFAULT_VOCABULARY`` in the directory set by the TOKENIZER_DIR environment variable.
        """
        if not (path or os.environ.get("TOKENIZER_DIR")):
            raise ValueError("give the path of a vocabulary file, or set TOKENIZER_DIR")
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in _COUNTER_FACTORIES:
            raise ValueError(
                f"a vocabulary file ends in one of {', '.join(_COUNTER_FACTORIES)}, unlike {file}"
            )
        return cls(file.suffix, file.read_bytes())

    @cached_property
    def count(self) -> Callable[[str], int]:
        """Count all tokens in a text. No special tokens are added, and any in the input are treated as plain text."""
        return _COUNTER_FACTORIES[self.kind](self.content)


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        window_starts = range(
            0, len(text) - _LONG_PIECE_THRESHOLD + 1, _LONG_PIECE_THRESHOLD
        )
        if any(
            _CHAR_CLASS_RUN.fullmatch(text, start, start + _LONG_PIECE_THRESHOLD)
            for start in window_starts
        ):
            return sum(
                count_bpe_tokens(match[0].encode(), ranks)
                for match in regex.finditer(SPLIT_PATTERN, text)
            )
        return len(encoding.encode_ordinary(text))

    return count_tokens


def count_bpe_tokens(piece: bytes, ranks: Mapping[bytes, int]) -> int:
    """Count BPE tokens by merging adjacent pairs, lowest rank first, in O(n log n) time."""
    if piece in ranks:
        return 1
    size = token_count = len(piece)
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def enqueue_merge(start: int) -> None:
        if (
            start >= 0
            and (middle := token_end[start]) < size
            and (pair := piece[start : token_end[middle]]) in ranks
        ):
            heapq.heappush(merge_heap, (ranks[pair], start, middle, token_end[middle]))

    for start in range(size):
        enqueue_merge(start)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if token_end[start] == middle and token_end[middle] == end:
            token_end[start], token_end[middle], prev_start[end] = end, -1, start
            token_count -= 1
            enqueue_merge(prev_start[start])
            enqueue_merge(start)
    return token_count


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(model.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}
