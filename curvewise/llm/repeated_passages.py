"""Removing passages that stand in more than one place.

A window is a run of so many words.  Equal windows have the same anchor, their
eight-word run with the least hash, and neighbours mostly share it, so there are far
fewer anchors than windows.  A first pass counts the anchors in a count-min sketch:
every partition counts into cells by hash, and the cells of all partitions are added
up.  A cell's count is never below that of an anchor in it, nor of a window with that
anchor.  A second pass takes the windows whose anchor may be repeated and groups them
exactly; all others stand in one place only.

The sketch has a fixed size, so that every task can hold it.  Beyond some hundred
million anchors it lets more windows through, and the exact grouping takes over.
That one counts whole stretches of windows with one anchor first.  Only where
different stretches surround the same anchor are their windows compared, those of
equal stretches once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.kept_words import identified, without_ranges
from curvewise.llm.pretokens import Powers, mix, ranges
from curvewise.llm.word_runs import RunHashes, parts, word_hashes
from curvewise.session import new_work_path

ANCHOR_WORDS = 8
ROWS = 2


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least value of each ``width`` neighbours stands, the leftmost of equal ones."""
    place, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        right = values[step:] < values[:-step]
        values = np.where(right, values[step:], values[:-step])
        place = np.where(right, place[step:], place[:-step])
        size += step
    return place


class Stretches:
    """The runs of neighbouring windows with the same anchor in a column of texts."""

    def __init__(self, column: pa.Array, window: int, powers: Powers) -> None:
        words, self.bounds = word_hashes(column, powers)
        self.window, few = window, min(ANCHOR_WORDS, window)
        self.anchor = self.owner = self.first = self.size = np.empty(0, np.int64)
        if len(words) < window:
            return
        grams = RunHashes(words, powers).of(np.arange(len(words) - few + 1), few)
        begin = np.arange(len(words) - window + 1)
        owner = np.searchsorted(self.bounds, begin, "right") - 1
        inside = begin + window <= self.bounds[owner + 1]
        begin, owner = begin[inside], owner[inside]
        place = least_in_windows(grams, window - few + 1)[begin]
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(begin, prepend=-2) != 1))
        self.first, self.owner, self.size = begin[new], owner[new], np.diff(np.append(new, len(begin)))
        self.anchor = grams[place[new]]
        # A second family of hashes, so that anchor and hash together tell windows apart.
        self.hashes = RunHashes(mix(words + np.uint64(1)), powers)

    def cells(self, bits: int) -> np.ndarray:
        """The cell of each anchor in each row of the sketch, which has 2**bits cells."""
        row = [self.anchor.astype(np.uint64), mix(self.anchor.astype(np.uint64))]
        return np.stack([(h >> np.uint64(64 - bits)).astype(np.int64) + (k << bits) for k, h in enumerate(row)])


def marked(cells: DataFrame, size: int) -> np.ndarray:
    """``size`` bits, of which those in the column ``cell`` are set."""
    place = F.col("cell").cast("long") + 1
    packed = (cells.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bits = np.zeros(size >> 3, np.uint8)
    for bucket, part in packed.collect():
        at = (bucket - 1) * len(part)
        bits[at:at + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def repeated_cells(docs: DataFrame, window: int, cell_bits: int) -> np.ndarray:
    """A bit for each cell of the sketch that counts two anchors or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            found = [Stretches(p["text"], window, powers).cells(cell_bits).ravel() for p in parts(batch, ["text"])]
            cells, n = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(n.astype(np.int32))], names=["cell", "n"])

    counted = docs.select("text").mapInArrow(count, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    return marked(counted.where("n > 1"), ROWS << cell_bits)


def stretches_in(docs: DataFrame, window: int, cell_bits: int, bits: np.ndarray, with_windows: bool = False) -> DataFrame:
    """The stretches whose anchor is in marked cells: with their places, or with the hashes of their windows."""
    rows = len(bits) * 8 >> cell_bits

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in parts(batch, ["text"]):
                s = Stretches(part["text"], window, powers)
                cells = s.cells(cell_bits)[:rows]
                at = np.flatnonzero(((bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=0))
                if not len(at):
                    continue
                first, size, owner = s.first[at], s.size[at], s.owner[at]
                columns = {"anchor": pa.array(s.anchor[at].view(np.int64)),
                           "stretch": pa.array(s.hashes.of(first, size + window - 1).view(np.int64))}
                if with_windows:
                    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
                    hashes = s.hashes.of(ranges(first, size), window).view(np.int64)
                    columns["windows"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes))
                else:
                    columns |= {c: part[c].take(pa.array(owner)) for c in ("key", "digest")}
                    columns |= {"first": pa.array((first - s.bounds[owner]).astype(np.int32)), "size": pa.array(size.astype(np.int32))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    more = "windows array<long>" if with_windows else (
        f"key {docs.schema['key'].dataType.simpleString()}, digest long, first int, size int")
    return docs.mapInArrow(find, f"anchor long, stretch long, {more}")


def repeated_ranges(docs: DataFrame, window: int, cell_bits: int) -> DataFrame:
    """Per key and digest of :func:`identified` rows: ``ranges`` of words (first, length) in repeated windows."""
    spark, path, stretch = docs.sparkSession, new_work_path(docs.sparkSession, "passages"), ["anchor", "stretch"]

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    places = written(stretches_in(docs, window, cell_bits, repeated_cells(docs, window, cell_bits)), "places")
    counts = written(places.groupBy(*stretch).count(), "counts")
    # A stretch that stands twice consists of repeated windows.  Others can only share windows
    # with different stretches around the same anchor, so anchors with several are looked at closer.
    several = counts.groupBy("anchor").count().where("count > 1")
    bits = marked(several.select(F.shiftrightunsigned("anchor", 64 - cell_bits).alias("cell")), 1 << cell_bits)
    distinct = written(stretches_in(docs, window, cell_bits, bits, with_windows=True).groupBy(*stretch)
                       .agg(F.count("*").alias("times"), F.any_value("windows").alias("windows")), "distinct")
    windows = distinct.select(*stretch, "times", F.posexplode("windows").alias("at", "hash"))
    repeated = windows.groupBy("anchor", "hash").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", "hash")
    single = windows.where("times = 1").join(repeated, ["anchor", "hash"]).select(*stretch, "at", F.lit(1).alias("only"))
    whole = counts.where("count > 1").select(*stretch, F.lit(0).alias("at"), F.lit(None).cast("int").alias("only"))
    span = F.struct((F.col("first") + F.col("at")).alias("first"), (F.coalesce("only", "size") + window - 1).alias("length"))
    return (places.join(whole.union(single), stretch).select("key", "digest", span.alias("span"))
            .groupBy("key", "digest").agg(F.collect_list("span").alias("ranges")))


def remove_repeated_passages(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text",
                             cell_bits: int = 26) -> DataFrame:
    """Every document without the words of any ``window`` words in a row that also start anywhere else.

    Columns: ``key``, ``text`` (the words left, unchanged, joined by one space),
    ``n_words`` and ``n_removed``.  All places of a repeated passage go, the first one
    too, whether they lie in one document or in several, overlapping or not.  Texts
    count as they come in, not as others leave them.

    Words stand between ASCII white space.  Null and empty texts give an empty text
    and no words; texts shorter than a window only lose their spacing.  Repeated rows
    are copies of each other; rows with a null key take part like all others.

    The sketch has two rows of 2**``cell_bits`` cells (15 bits at least).  Tasks hold a
    bit for each, 16 MB by default; its size changes the cost and never the result.
    """
    docs = identified(docs, key, text)
    return without_ranges(docs, repeated_ranges(docs, window, cell_bits)).withColumnsRenamed({"key": key, "text": text})
