"""All pairs of texts that may be near copies, by the rarest shingles that they share.

Two near copies have most of their weight in common.  With each text's shingles in
one order for all, rare ones first, the first shingle that the two share therefore
comes early in both: what follows it must hold enough weight.  Each text is listed
under such early shingles only, and two near copies always meet in a list.

Shingles that stand in one text alone list nothing.  To find them, every part of the
corpus sends its shingles, packed, to tables that are partitioned by hash, and gets
back those that others have too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from curvewise.llm.word_runs import parts

# A table gets the shingles of about so much text.
TABLE_CHARS = 16_000_000
MAX_TABLES = 1 << 16
PART_BYTES = 8 << 20
HASH_BITS = np.uint64(40)
# Weights are sent in steps of this, and sums compared with some tolerance for it.
STEP, SLACK = 1 / 4096, 0.999


def early_shingles(docs: DataFrame, shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
                   threshold: float) -> DataFrame:
    """``shingle``, ``key``, ``weight`` (of the whole text) and ``rest``, for the documents (``key``, ``text``).

    ``shingles`` gives the text number (ascending), hash and weight of each text's distinct
    shingles.  ``rest`` is the weight of the shingle and all more common ones of its text.
    """
    key_type = docs.schema["key"].dataType.simpleString()
    chars = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    tables = min(MAX_TABLES, chars // TABLE_CHARS + 1)
    columns = f"part long, table long, hashes binary, counts binary, owners binary, weights binary, keys array<{key_type}>"
    keys_type = pa.list_(docs.limit(0).toArrow().schema.field("key").type)

    def packed(part: int, table: int, hashes: np.ndarray, counts: np.ndarray, owners: np.ndarray, weights: np.ndarray, keys=None) -> tuple:
        return part, table, pack_sorted(hashes), pack(counts), pack(owners), pack(weights), keys

    def as_rows(found: list[tuple]) -> pa.Table:
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4, keys_type]
        names = ["part", "table", "hashes", "counts", "owners", "weights", "keys"]
        return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], names=names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, none = TaskContext.get().partitionId() << 32, np.empty(0, np.uint64)
        for batch in batches:
            for part in parts(batch, ["text"], PART_BYTES):
                owners, hashes, weights = shingles(part["text"])
                weights = np.rint(weights / STEP).astype(np.int64)
                ids = ((hashes & np.uint64(0xFFFF)) % np.uint64(tables)) << HASH_BITS | hashes >> (np.uint64(64) - HASH_BITS)
                order = np.argsort(ids)
                ids, owners = ids[order], owners[order]
                cuts = np.searchsorted(ids, np.arange(tables + 1, dtype=np.uint64) << HASH_BITS)
                total = np.bincount(owners, weights[order], len(part)).astype(np.int64)
                found = [packed(number, t, ids[a:b], none, owners[a:b], weights[order[a:b]])
                         for t, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                # The part's keys and total weights go the same way, as a table of their own.
                found.append(packed(number, -1 - number, none, none, none, total, part["key"].to_pylist()))
                yield from as_rows(found).to_batches()
                number += 1

    def keep_shared(rows: pa.Table) -> pa.Table:
        if rows["keys"][0].is_valid:
            return rows
        held = [unpack_sorted(h) for h in rows["hashes"].to_pylist()]
        _, which, counts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        counts, at, found = counts[which], 0, []
        for i, hashes in enumerate(held):
            n = counts[at:at + len(hashes)]
            at += len(hashes)
            shared = n > 1
            if shared.any():
                owners, weights = (unpack(rows[c][i].as_py())[shared] for c in ("owners", "weights"))
                found.append(packed(rows["part"][i].as_py(), 0, hashes[shared], n[shared], owners, weights))
        return as_rows(found)

    def list_early(rows: pa.Table) -> pa.Table:
        own = rows.filter(rows["keys"].is_valid())
        total, keys = unpack(own["weights"][0].as_py()).astype(np.int64), own["keys"].combine_chunks().flatten()
        rows = rows.filter(rows["keys"].is_null())
        hashes = np.concatenate([np.empty(0, np.uint64), *map(unpack_sorted, rows["hashes"].to_pylist())])
        counts, owners, weights = (np.concatenate([np.empty(0, np.int64), *[unpack(v).astype(np.int64) for v in rows[c].to_pylist()]])
                                   for c in ("counts", "owners", "weights"))
        enough = np.bincount(owners, weights, len(total))[owners] >= SLACK * threshold * total[owners]
        hashes, counts, owners, weights = (v[enough] for v in (hashes, counts, owners, weights))
        order = np.lexsort((hashes, -counts, owners))
        hashes, owners, weights = hashes[order], owners[order], weights[order]
        sums, first = np.cumsum(weights), np.searchsorted(owners, owners)
        rest = sums - (sums[first] - weights[first]) if len(sums) else sums
        early = rest >= SLACK * threshold * total[owners]
        return pa.table({"shingle": pa.array(hashes[early].view(np.int64)), "key": keys.take(pa.array(owners[early])),
                         "weight": pa.array(total[owners[early]]), "rest": pa.array(rest[early])})

    return (docs.mapInArrow(send, columns).groupBy("table").applyInArrow(keep_shared, columns)
            .groupBy("part").applyInArrow(list_early, f"shingle long, key {key_type}, weight long, rest long"))


def candidate_pairs(early: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) of different ``classes`` (``id``, ``class``) that meet under an early shingle."""
    listed = (early.join(classes.withColumnRenamed("id", "key"), "key", "left")
              .withColumn("class", F.coalesce("class", "key")))
    mixed = listed.groupBy("shingle").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    listed = listed.join(mixed.select("shingle"), "shingle", "left_semi")
    other = listed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("key", "class", "weight", "rest")])
    # Under the rarest shingle that two texts share, neither has less left than they have in common.
    common = SLACK * threshold / (1 + threshold) * (F.col("weight") + F.col("other_weight"))
    met = (F.col("key") < F.col("other_key")) & (F.col("class") != F.col("other_class")) & (F.least("rest", "other_rest") >= common)
    return listed.join(other, "shingle").where(met).select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct()
