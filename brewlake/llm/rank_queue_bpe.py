"""Byte-level BPE encoding and decoding by a queue of merge ranks.

All words that are to be encoded form one linked list of tokens, cut between words. Each pair of
neighbours that the vocabulary can merge waits in the bucket of its merge's rank. A hierarchical bitmap
marks the buckets in use, so finding the lowest rank takes a find-first-set on each level. All pairs in that
bucket are merged at once; pairs that earlier merges have broken up are stale and skipped. The time
depends on the number of merges and not on the length of a word, so very long words are no special case.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from brewlake.llm.batches import id_and_text, map_rows
from brewlake.llm.encoding import BYTE_LEVEL_WORDS

NONE = np.int32(2**31 - 1)
#: Characters whose new words are encoded together.
AT_ONCE = 2_000_000


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The numbers in ascending order, each once."""
    numbers = np.sort(numbers)
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])]


class RankSet:
    """A set of ranks that finds its smallest quickly: a bit on each level marks a used word of 64 below."""

    def __init__(self, most: int):
        self.levels = [[0] * (most // 64 + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (len(self.levels[-1]) // 64 + 1))

    def add(self, rank: int) -> None:
        for level in self.levels:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def pop(self) -> int | None:
        """Removes and returns the smallest rank."""
        if not self.levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        return rank


class ByteBpe:
    """A vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = tokens
        self.texts = [b""] * (max(tokens.values()) + 1)
        for text, i in tokens.items():
            self.texts[i] = text
        self.byte_ids = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((tokens[t[:k]] << 32 | tokens[t[k:]], i) for t, i in tokens.items()
                       for k in range(1, len(t)) if t[:k] in tokens and t[k:] in tokens)
        pairs = pairs or [(-1, NONE)]
        self.pairs, self.ranks = np.array([p for p, _ in pairs], np.int64), np.array([r for _, r in pairs], np.int32)

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or ``NONE``."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word, encoded on its own, as little-endian unsigned 32-bit integers."""
        size = np.array([len(w) for w in words], np.int64)
        token = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        n = len(token)
        word = np.repeat(np.arange(len(words), dtype=np.int32), size)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        last = np.cumsum(size)[size > 0] - 1
        after[last] = -1
        before[(np.cumsum(size) - size)[size > 0]] = -1
        waiting, used, rank = defaultdict(list), RankSet(len(self.texts)), np.full(n, NONE)
        again: set[int] = set()

        def enqueue(at: np.ndarray) -> None:
            at = at[rank[at] < NONE]
            if not len(at):
                return
            at = at[np.argsort(rank[at], kind="stable")]
            ranks = rank[at]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for r, start, end in zip(ranks[starts[:-1]].tolist(), starts, starts[1:], strict=False):
                waiting[r].append(at[start:end])
                used.add(r)

        pairs = np.flatnonzero(after >= 0)
        rank[pairs] = self.merge_rank(token[pairs], token[after[pairs]])
        enqueue(pairs)
        chosen = np.zeros(n + 1, bool)  # the entry at the end answers for a missing neighbour
        while (r := used.pop()) is not None:
            at = distinct(np.concatenate(waiting.pop(r)))
            at = at[rank[at] == r]  # others are stale
            if not len(at):
                continue
            chosen[at] = True
            follows = chosen[before[at]]
            chosen[at] = False
            if follows.any():  # of overlapping pairs, as in a run of one letter, every other one is merged
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(follows, 0, order))) % 2 == 0]
            right = after[at]
            beyond = after[right]
            token[at], after[at], token[right], rank[right] = r, beyond, -1, NONE
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            left = before[at]
            changed = distinct(np.concatenate([at, left[left >= 0]]))
            changed = changed[token[changed] >= 0]
            end = after[changed] < 0
            rank[changed[end]] = NONE
            changed = changed[~end]
            rank[changed] = self.merge_rank(token[changed], token[after[changed]])
            early = changed[rank[changed] < r]
            if len(early):  # a merge made way for one of lower rank, which comes before others of this rank
                again.update(word[early].tolist())
            enqueue(changed)
        left = token >= 0
        ends = (4 * np.cumsum(np.bincount(word[left], minlength=len(words)))).tolist()
        data = token[left].astype("<u4").tobytes()
        out = [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        for i in again:
            out[i] = self.encode_singly(words[i])
        return out

    def encode_singly(self, word: bytes) -> bytes:
        """The ids of one word, one merge at a time, for words where the order within a rank matters."""
        import heapq

        token = [self.tokens[bytes([b])] for b in word]
        n = len(token)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]

        def rank(i: int) -> int | None:
            return None if i < 0 or token[i] < 0 or after[i] < 0 else self.tokens.get(self.texts[token[i]] + self.texts[token[after[i]]])

        queue = [(r, i) for i in range(n) if (r := rank(i)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = heapq.heappop(queue)
            if rank(i) != r:
                continue
            right = after[i]
            token[i], after[i], token[right] = r, after[right], -1
            if after[i] >= 0:
                before[after[i]] = i
            for k in (i, before[i]):
                if (new := rank(k)) is not None:
                    heapq.heappush(queue, (new, k))
        return np.array([t for t in token if t >= 0], "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.texts.__getitem__, ids.tolist()))


class TextCoder:
    """Encodes texts word by word. ``most`` bounds the number of remembered words, not what can be encoded."""

    def __init__(self, bpe: ByteBpe, most: int = 700_000):
        import regex

        self.bpe, self.most, self.cut, self.known = bpe, most, regex.compile(BYTE_LEVEL_WORDS).findall, {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        words = [self.cut(t) for t in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = list(set(chain.from_iterable(words)))
        self.known.update(zip(new, self.bpe.encode_words([w.encode() for w in new]), strict=True))
        return [b"".join(map(self.known.__getitem__, some)) for some in words]


@lru_cache(maxsize=2)
def load_ranks(path: str) -> TextCoder:
    """The coder for a file with a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return TextCoder(ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}))


def encode_documents(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids as little-endian unsigned 32-bit integers in ``ids``.

    A null or empty text has no ids. Rows with null or repeated ids are encoded like all others.
    An empty table gives no rows. Other columns are not read.
    """

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        encoder = load_ranks(ranks_file)
        waiting, size = [], 0

        def encoded() -> list[tuple]:
            return [(i, ids) for (i, _), ids in zip(waiting, encoder.encode([t for _, t in waiting]), strict=True)]

        for rows in lists:  # new words of many texts are encoded together
            waiting += rows
            size += sum(len(t) for _, t in rows)
            if size > AT_ONCE:
                yield encoded()
                waiting, size = [], 0
        if waiting:
            yield encoded()

    return map_rows(id_and_text(docs, id_col, text_col), "doc_id long, ids binary", work)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds the bytes that each row's ``ids`` stand for as ``decoded``."""

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        bpe = load_ranks(ranks_file).bpe
        for rows in lists:
            yield [(i, ids, bpe.decode(np.frombuffer(ids, "<u4"))) for i, ids in rows]

    return map_rows(encoded.select("doc_id", "ids"), "doc_id long, ids binary, decoded binary", work)
