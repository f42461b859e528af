"""Taking ranges of words out of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text`` and ``digest``: a row is told by its key and its text, so repeated keys don't mix."""
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))


def same_row(a: DataFrame, b: DataFrame) -> Column:
    return (a["digest"] == b["digest"]) & a["key"].eqNullSafe(b["key"])


def without_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``key``, ``text`` (the words left, joined by one space), ``n_words`` and ``n_removed``.

    ``docs`` comes from :func:`identified`.  ``ranges`` has one row per key and digest
    with ``ranges``, an array of (first, length) in words; further columns of it stay.
    """
    more = [c for c in ranges.columns if c not in ("key", "digest", "ranges")]
    joined = docs.join(ranges, same_row(docs, ranges), "left").select(docs["key"], "text", "ranges", *more)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, words, removed = [], [], []
            for text, spans in zip(batch["text"], batch["ranges"]):
                # Splitting bytes knows the ASCII white space alone.
                tokens = (text.as_py() or "").encode().split()
                words.append(len(tokens))
                if spans.is_valid:
                    edges = np.zeros(len(tokens) + 1, np.int64)
                    first, length = (np.asarray(spans.values.field(k)) for k in (0, 1))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + length, -1)
                    tokens = [tokens[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                removed.append(words[-1] - len(tokens))
                left.append(b" ".join(tokens).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(left, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                 *[batch[c] for c in more]], names=["key", "text", "n_words", "n_removed", *more])

    kept = ", ".join(f"{c} {ranges.schema[c].dataType.simpleString()}" for c in more)
    schema = f"key {docs.schema['key'].dataType.simpleString()}, text string, n_words long, n_removed long"
    return joined.mapInArrow(cut, schema + (f", {kept}" if kept else ""))
