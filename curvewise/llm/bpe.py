"""Byte-level BPE encoding and decoding of whole texts.

A word is held as a contiguous array of its parts with the merge rank of each
pair of neighbours beside it.  The array is scanned for the least rank, the
boundary between those two parts is deleted, and the ranks on both sides are
looked up anew, until no pair can be merged.  Words of like length are rows of
one numpy matrix, so that each step merges one pair in every row.  Words beyond
``SCAN_BYTES`` take their merges from a heap instead, which gives the same
result in n log n steps.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curvewise.llm.pretokens import TextEncoder, Vocabulary, ranges, texts_of

SCAN_BYTES = 64
ROWS = 4096
NEVER = np.int32(2**31 - 1)


class WordMerger:
    """Merges the bytes of words in the order of the vocabulary's ranks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.merges = vocabulary.merges
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)
        pairs = np.array([(a << 32 | b, rank, merged) for (a, b), (rank, merged) in self.merges.items()], np.int64)
        self.pairs, self.ranks = pairs[np.argsort(pairs[:, 0]), :2].T.copy()
        self.merged = np.zeros(len(pairs), np.int64)
        self.merged[pairs[:, 1]] = pairs[:, 2]

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(sizes, kind="stable")
        short = order[:np.searchsorted(sizes[order], SCAN_BYTES, "right")]
        parts: list[np.ndarray] = []
        counts = np.zeros(len(data), np.int64)
        for at in range(0, len(short), ROWS):
            rows = short[at:at + ROWS]
            flat, counts[rows] = self.scan([data[i] for i in rows], sizes[rows])
            parts.append(flat)
        for i in order[len(short):]:
            parts.append(np.array(self.queue(self.byte_ids[np.frombuffer(data[i], np.uint8)].tolist())))
            counts[i] = len(parts[-1])
        by_size = np.concatenate(parts)
        starts = np.empty(len(data), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return by_size[ranges(starts, counts)], counts

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; ``NEVER`` for those that don't merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def scan(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = int(sizes.max())
        columns = np.arange(width + 1)
        parts = np.full((len(words), width + 1), -1, np.int64)
        parts[columns < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(parts.shape, NEVER, np.int64)
        both = columns < sizes[:, None] - 1
        ranks[both] = self.rank(parts[both], parts[:, 1:][both[:, :-1]])
        done, counts, live = parts, sizes.copy(), np.arange(len(words))
        parts = parts.copy()
        while True:
            at = ranks.argmin(1)
            least = ranks[np.arange(len(live)), at]
            more = least < NEVER
            if not more.all():
                done[live[~more]] = parts[~more]
                parts, ranks, live, at, least = parts[more], ranks[more], live[more], at[more], least[more]
            if not len(live):
                return done[columns < counts[:, None]], counts
            row, here = np.arange(len(live)), at[:, None]
            parts[row, at] = self.merged[least]
            next_column = np.minimum(columns + 1, width)
            parts = np.where(columns > here, parts[:, next_column], parts)
            ranks = np.where(columns >= here, ranks[:, next_column], ranks)
            counts[live] -= 1
            right = at + 1 < counts[live]
            ranks[row, at] = NEVER
            ranks[row[right], at[right]] = self.rank(parts[row[right], at[right]], parts[row[right], at[right] + 1])
            left = at > 0
            ranks[row[left], at[left] - 1] = self.rank(parts[row[left], at[left] - 1], parts[row[left], at[left]])

    def queue(self, parts: list[int]) -> list[int]:
        n, find = len(parts), self.merges.get
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(*m, i, parts[i], parts[i + 1]) for i in range(n - 1) if (m := find((parts[i], parts[i + 1])))]
        heap = [(rank, i, merged, a, b) for rank, merged, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, merged, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (m := find((parts[left], parts[right]))):
                    heapq.heappush(heap, (m[0], left, m[1], parts[left], parts[right]))
        return [p for p in parts if p >= 0]


class Decoder:
    """Texts from ids: the tokens' bytes one after another, read as UTF-8."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __call__(self, ids: np.ndarray) -> str:
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])].tobytes().decode("utf-8", "replace")


def encode_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                  keep_ids: bool = False) -> DataFrame:
    """Encode each text, decode the ids again, and return digests of both.

    One row per input row: ``key``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the decoded
    text in UTF-8); with ``keep_ids`` also ``ids`` and ``decoded`` themselves.
    ``tokenizer`` is the path of the vocabulary file, read where this is called.

    A null text counts as empty, and an empty one has no ids.  Special tokens
    written out in a text become their ids.  Each row is handled by itself:
    repeated rows and null keys stay, and other columns are ignored.  Tasks
    keep no state between batches but the words seen, so a lost one is rerun.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    fields = [f"{key} {docs.schema[key].dataType.simpleString()}", "n_tokens long", "ids_sha256 string",
              "decoded_sha256 string"] + ["ids array<int>", "decoded string"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(spec)
        encoder, decode = TextEncoder(vocabulary.special, WordMerger(vocabulary)), Decoder(vocabulary.tokens)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids, counts = encoder.encode(texts_of(part.column(1)))
                each = np.split(ids, np.cumsum(counts)[:-1])
                hashes, decoded_hashes, kept = [], [], ([], [])
                for own in each:
                    decoded = decode(own)
                    hashes.append(hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())
                    decoded_hashes.append(hashlib.sha256(decoded.encode()).hexdigest())
                    if keep_ids:
                        kept[0].append(own.astype(np.int32))
                        kept[1].append(decoded)
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(hashes), pa.array(decoded_hashes)]
                if keep_ids:
                    columns += [pa.array(kept[0], pa.list_(pa.int32())), pa.array(kept[1], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split(" ")[0] for f in fields])

    return docs.select(key, text).mapInArrow(run, ", ".join(fields))
