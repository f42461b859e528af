"""Scoring documents with an n-gram language model of the whole corpus.

Stupid backoff: a word after its context scores the count of both divided by
the count of the context; if both are found nowhere else, the context loses its
first word and the score is multiplied by a constant.  The document's own
n-grams are left out of the counts, so it is judged by the other documents.

Documents are dealt into blocks of bounded size.  Each block sends its distinct
n-grams, as hashes, to count tables that are partitioned by hash; there the
counts of all blocks are added up, joined back to the n-grams of each block,
and summed per document.  Packing the n-grams of a block and a partition into
one row, in order of hash, keeps the exchange at some five bytes an n-gram.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from curvewise.llm.pretokens import Powers
from curvewise.llm.word_runs import parts, run_hashes, word_hashes

BLOCK_CHARS = 10_000_000
# A partition of the count tables gets the n-grams of about so much text.
TABLE_CHARS = 10_000_000
MAX_TABLES = 1 << 16


class Block:
    """The n-grams of a block's documents, place by place."""

    def __init__(self, table: pa.Table, order: int, tables: int) -> None:
        powers = Powers()
        hashes, counts = [], []
        for part in parts(table, ["text"]):
            words, bounds = word_hashes(part["text"], powers)
            hashes.append(words)
            counts.append(np.diff(bounds))
        self.words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
        self.order, self.tables = order, tables

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Table number and 48 bits of hash in one integer, and the document."""
        h, owner = run_hashes(self.words, self.bounds, n)
        h = h + np.uint64(n * 0x9E3779B97F4A7C15 % 2**64)
        return ((h & np.uint64(0xFFFF)) % np.uint64(self.tables)) << np.uint64(48) | h >> np.uint64(16), owner

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The block's distinct n-grams of all lengths in order, with their counts."""
        found = [np.unique(self.grams(n)[0], return_counts=True) for n in range(1, self.order + 1)]
        keys = np.concatenate([k for k, _ in found])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], np.concatenate([c for _, c in found])[order]
        first = np.flatnonzero(np.diff(keys, prepend=np.uint64(2**64 - 1)))
        return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = 2,
                    backoff: float = 0.4) -> DataFrame:
    """One row per input row: ``key``, ``n_words``, ``log_score`` and ``mean_log_score``.

    ``log_score`` is the sum of the words' natural log scores, and the mean is
    per word.  A word found in no other document counts as found once.  A text
    without words, null ones among them, has 0 words, the sum 0 and a null mean.
    Repeated rows are documents of their own.  Other columns are ignored.
    """
    chars = docs.agg(F.sum(F.length(text).cast("long"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    tables = min(MAX_TABLES, chars * order // TABLE_CHARS + 1)
    key_type = docs.schema[key].dataType.simpleString()
    placed = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                          F.pmod(F.xxhash64(key, text), F.lit(blocks)).alias("block"))
              .repartition(F.col("block")))

    def count(table: pa.Table) -> pa.Table:
        block = Block(table, order, tables)
        keys, counts = block.distinct()
        cuts = np.searchsorted(keys, np.arange(tables + 1, dtype=np.uint64) << np.uint64(48))
        spans = list(zip(cuts[:-1], cuts[1:]))
        return pa.table({
            "table": pa.array(range(tables), pa.int32()),
            "block": pa.array([table["block"][0].as_py()] * tables, pa.int64()),
            "grams": pa.array([pack_sorted(keys[a:b] & np.uint64(2**48 - 1)) for a, b in spans], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for a, b in spans], pa.binary()),
            "words": pa.array([len(block.words)] * tables, pa.int64())})

    def add_up(rows: pa.Table) -> pa.Table:
        held = [unpack_sorted(g) for g in rows["grams"].to_pylist()]
        counts = np.concatenate([unpack(c) for c in rows["counts"].to_pylist()])
        _, which = np.unique(np.concatenate(held), return_inverse=True)
        totals = np.bincount(which, counts)[which] if len(which) else np.empty(0)
        cuts = np.cumsum([0] + [len(h) for h in held])
        words = sum(rows["words"].to_pylist())
        return pa.table({
            "table": rows["table"], "block": rows["block"],
            "totals": pa.array([pack(totals[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
            "words": pa.array([words] * len(rows), pa.int64())})

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(table, order, tables)
        keys, _ = block.distinct()
        found = found.sort_by("table")
        totals = np.concatenate([unpack(t) for t in found["totals"].to_pylist()]).astype(np.int64)
        corpus = found["words"][0].as_py()
        n_words = np.diff(block.bounds)
        # Counts in other documents, for each place and length of run.
        others = []
        for n in range(1, order + 1):
            grams, owner = block.grams(n)
            _, which, own = np.unique(grams ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                      return_inverse=True, return_counts=True)
            others.append((totals[np.searchsorted(keys, grams)] - own[which], owner))
        best = np.log(np.maximum(others[0][0], 1) / max(corpus, 1))
        for n in range(2, order + 1):
            both, owner = others[n - 1]
            begin = np.arange(len(owner)) - np.searchsorted(owner, owner)
            last = block.bounds[owner] + begin + n - 1
            shorter, lengths = others[n - 2][0], np.maximum(n_words - n + 2, 0)
            context = shorter[(np.cumsum(lengths) - lengths)[owner] + begin]
            with np.errstate(divide="ignore", invalid="ignore"):
                best[last] = np.where(both > 0, np.log(both / np.maximum(context, 1)), math.log(backoff) + best[last])
        total = np.bincount(others[0][1], best, len(n_words)) if len(best) else np.zeros(len(n_words))
        return pa.table({
            key: table["key"], "n_words": pa.array(n_words, pa.int64()), "log_score": pa.array(total, pa.float64()),
            "mean_log_score": pa.array(total / np.maximum(n_words, 1), pa.float64(), mask=n_words == 0)})

    sent = placed.groupBy("block").applyInArrow(count, "table int, block long, grams binary, counts binary, words long")
    totals = sent.groupBy("table").applyInArrow(add_up, "table int, block long, totals binary, words long")
    return (placed.groupBy("block").cogroup(totals.groupBy("block"))
            .applyInArrow(score, f"{key} {key_type}, n_words long, log_score double, mean_log_score double"))
