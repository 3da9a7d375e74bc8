"""Byte-level BPE from a file of ranks, which travels with the job, so that executors need no such file."""

from __future__ import annotations

import base64
import functools
from pathlib import Path

import numpy as np
import tiktoken

#: How this vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    for token, rank in tokens.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}), lengths


class Tokenizer:
    """encode() gives a text's token ids; the names of special tokens are ordinary text. lengths: bytes of each id."""

    def __init__(self, ranks_path: str) -> None:
        self._ranks = Path(ranks_path).read_bytes()

    def encode(self, text: str | None) -> np.ndarray:
        return np.array(_encoding(self._ranks)[0].encode_ordinary(text or ""), np.uint32)

    @property
    def lengths(self) -> np.ndarray:
        return _encoding(self._ranks)[1]
