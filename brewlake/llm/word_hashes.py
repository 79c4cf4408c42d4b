"""Stable 64-bit hashes of the words and word runs of many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BASE, TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
CODES = np.random.default_rng(20_240_101).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * TURN
    x = (x ^ x >> np.uint64(29)) * BASE
    return x ^ x >> np.uint64(32)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the number of its text; words are cut at ASCII white space."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = SPACE[data]
    first = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    size = last - first
    powers = np.cumprod(np.full(int(size.max()), BASE))
    inside = np.flatnonzero(~space)
    begin = np.cumsum(size) - size
    values = CODES[data[inside]] * powers[np.arange(len(inside)) - np.repeat(begin, size)]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return mix(np.add.reduceat(values, begin)), np.searchsorted(ends, first, side="right")


def shingle_sets(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run, an empty one none."""
    words, owner = word_hashes(texts)
    count = np.bincount(owner, minlength=len(texts))
    end = np.cumsum(count)
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs[:len(words) - k] = mix(runs[:len(words) - k] ^ words[k:] + np.uint64(k))
    out = []
    for n, b in zip(count.tolist(), end.tolist(), strict=True):
        if 0 < n < size:
            whole = np.uint64(n)
            for w in words[b - n:b]:
                whole = mix(np.array([whole ^ w]))[0]
            out.append(np.array([whole]))
        else:
            out.append(np.unique(runs[b - n:max(b - size + 1, b - n)]))
    return out
