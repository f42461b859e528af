"""Hashes of the words, and of runs of words, of many texts at once.

Texts come as Arrow columns, whose bytes numpy reads in place.  Words are what
stands between white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvewise.llm.pretokens import Powers, mix

WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTES = np.where(WHITE, 0, mix(np.arange(1, 257, dtype=np.uint64)))
PART_BYTES = 4 << 20
# Words are hashed for so much text at once, which takes some thirty times its size in memory.
BLOCK_BYTES = 1 << 18


def parts(table: pa.RecordBatch | pa.Table, columns: list[str], size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of about ``size`` bytes of text; a longer text comes alone."""
    for batch in table.to_batches() if isinstance(table, pa.Table) else [table]:
        if not len(batch):
            continue
        length = sum(np.asarray(pc.fill_null(pc.binary_length(batch[c]), 0), np.int64) for c in columns)
        group = (np.cumsum(length) - length) // size
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(batch))):
            yield batch.slice(a, b - a)


def word_hashes(column: pa.Array, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and where each text's words begin (one more at the end)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    ink = ~WHITE[data]
    start = ink.copy()
    start[1:] &= ~ink[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    start[first] = ink[first]
    at = np.flatnonzero(start)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    hashes = np.empty(len(at), np.uint64)
    # A word belongs to the block in which it begins.
    first = np.flatnonzero(np.diff(at // BLOCK_BYTES, prepend=-1))
    for a, b in zip(first, np.append(first[1:], len(at))):
        block = data[at[a]:at[b] if b < len(at) else len(data)]
        up, down = powers.of(len(block))
        begin = at[a:b] - at[a]
        hashes[a:b] = np.add.reduceat(BYTES[block] * up, begin) * down[begin]
    return mix(hashes), np.searchsorted(at, offsets)


def run_hashes(words: np.ndarray, bounds: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside a text, and the text of each.

    With ``short``, a text of fewer words has one run of all its words.
    """
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), np.maximum(count - n + 1, 0))
    begin = np.arange(len(owner)) + (bounds[:-1] - np.cumsum(np.maximum(count - n + 1, 0))
                                     + np.maximum(count - n + 1, 0))[owner]
    factors = mix(np.arange(n, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    total = np.zeros(len(begin), np.uint64)
    for k in range(n):
        total += words[begin + k] * factors[k]
    if short:
        few = np.flatnonzero((count > 0) & (count < n))
        extra = np.zeros(len(few), np.uint64)
        for k in range(n - 1):
            has = count[few] > k
            extra[has] += words[bounds[few[has]] + k] * factors[k]
        total, owner = np.concatenate([total, extra]), np.concatenate([owner, few])
    return mix(total), owner


class RunHashes:
    """Hashes of runs of any length, each from two sums."""

    def __init__(self, words: np.ndarray, powers: Powers) -> None:
        up, self.down = powers.of(len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])
