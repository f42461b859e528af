"""Finding stretches of text that repeat themselves over and over, such as ``a b a b a b``.

Each document is cut into overlapping tiles, once for every octave of periods, with
tiles as long as three of its longest periods.  A tile is searched by itself: from the
boundary in it, the Z-function tells for each period how far the text agrees with itself
one period on, and likewise backwards.  That gives the part of a run inside the tile.
Parts are then dealt by document and period, and those that overlap make the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvewise.llm.kept_words import identified, without_ranges
from curvewise.llm.pretokens import Powers, mix, ranges
from curvewise.llm.word_runs import RunHashes, parts, word_hashes

# A run has this many words at least, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# From a boundary inside a run, one direction agrees over so many words at least.
PROBE = 8
FIRST_TILE = 16


def agreement(hashes: RunHashes, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words, up to ``limit``, are equal from ``a`` and ``b`` on (or before them)."""
    length = np.zeros(len(a), np.int64)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step := step >> 1:
        longer = length + step
        fits = np.flatnonzero(longer <= limit)
        x, y, n = a[fits], b[fits], longer[fits]
        if back:
            x, y = x - n, y - n
        length[fits[hashes.of(x, n) == hashes.of(y, n)]] += step
    return length


def least_factors(size: int) -> np.ndarray:
    """The least prime factor of each number below ``size``."""
    out = np.arange(size)
    for i in range(2, int(size**0.5) + 1):
        if out[i] == i:
            multiples = out[i * i::i]
            multiples[multiples == np.arange(i * i, size, i)] = i
    return out


def shorter_period(hashes: RunHashes, begin: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether a part of two periods or more is made of a shorter period that divides its own."""
    factors, rest, found = least_factors(int(period.max(initial=1)) + 1), period.copy(), np.zeros(len(period), bool)
    while (rest > 1).any():
        at = np.flatnonzero(rest > 1)
        factor = factors[rest[at]]
        shift = period[at] // factor
        n = length[at] - shift
        found[at] |= hashes.of(begin[at], n) == hashes.of(begin[at] + shift, n)
        rest[at] //= factor
    return found


def search_tiles(words: np.ndarray, bounds: np.ndarray, powers: Powers, at_once: int = 1 << 22) -> Iterator[tuple[np.ndarray, ...]]:
    """Parts of runs in all tiles: text number, period, first word, end.

    About ``at_once`` pairs of a boundary and a period are looked at together.
    """
    hashes, size = RunHashes(words, powers), np.diff(bounds)
    longest = int(size.max(initial=0)) // LEAST_PERIODS
    if longest == 0 or size.max() < LEAST_WORDS:
        return
    # Runs of PROBE words by where they begin; those over the end of a text equal no other.
    probe = mix(np.arange(len(words) + PROBE, dtype=np.uint64))
    owner = np.repeat(np.arange(len(size)), size)
    whole = np.flatnonzero(np.arange(len(words)) + PROBE <= bounds[owner + 1])
    probe[PROBE + whole] = hashes.of(whole, PROBE)

    tile, shortest = FIRST_TILE, 1
    while shortest <= longest:
        texts = np.flatnonzero(size >= max(LEAST_WORDS, LEAST_PERIODS * shortest))
        boundaries = ranges(np.zeros(len(texts), np.int64), -(-size[texts] // tile)) * tile
        of_text = np.repeat(texts, -(-size[texts] // tile))
        boundaries += bounds[of_text]
        periods = np.arange(shortest, min(tile, longest) + 1)
        rows = max(at_once // len(periods), 1)
        for at in range(0, len(boundaries), rows):
            b = boundaries[at:at + rows, None]
            other = np.minimum(b + periods, len(words) - 1)
            near = (probe[b + PROBE] == probe[other + PROBE]) | (probe[b] == probe[other])
            row, column = np.nonzero(near)
            b, q, text = b[row, 0], periods[column], of_text[at + row]
            start, end = bounds[text], bounds[text + 1]
            fits = (b + q < end) & (LEAST_PERIODS * q <= end - start)
            b, q, text, start, end = b[fits], q[fits], text[fits], start[fits], end[fits]
            after = agreement(hashes, b, b + q, np.minimum(b + 2 * tile, end) - b - q)
            before = agreement(hashes, b, b + q, np.minimum(tile, b - start), back=True)
            first, stop = b - before, b + q + after
            # What ends inside the tile is a whole run; the rest may go on in the next tile.
            open_ended = ((before == tile) & (first > start)) | ((stop == b + 2 * tile) & (stop < end))
            length = stop - first
            good = (length >= 2 * q) & (open_ended | (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)))
            good[good] = ~shorter_period(hashes, first[good], length[good], q[good])
            yield text[good], q[good], (first - start)[good], (stop - start)[good]
        tile, shortest = 2 * tile, tile + 1


def runs_of(docs: DataFrame) -> DataFrame:
    """Per key and digest of :func:`identified` rows with runs: ``runs`` (start, period, length), in this order."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in parts(batch, ["text"]):
                for text, *numbers in search_tiles(*word_hashes(part["text"], powers), powers):
                    text = pa.array(text)
                    yield pa.RecordBatch.from_arrays(
                        [part["key"].take(text), part["digest"].take(text), *[pa.array(n.astype(np.int64)) for n in numbers]],
                        names=["key", "digest", "period", "start", "stop"])

    found = docs.mapInArrow(search, f"key {docs.schema['key'].dataType.simpleString()}, digest long, "
                                    "period long, start long, stop long")
    # Two parts of one run share a period of words at least; two runs of one period share less.
    series = Window.partitionBy("key", "digest", "period").orderBy("start", "stop")
    reach = F.max("stop").over(series.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") + F.col("period") <= reach, 0).otherwise(1)
    length = F.max("stop") - F.min("start")
    return (found.withColumn("apart", apart)
            .withColumn("run", F.sum("apart").over(series.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "digest", "period", "run").agg(F.min("start").alias("start"), length.alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
            .groupBy("key", "digest").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its periodic runs cut down to their first period.

    A run is a stretch of at least 24 words and three times its smallest period that no
    neighbouring word extends.  Columns: ``key``, ``text`` (the words left, joined by one
    space), ``n_words``, ``n_removed`` and ``runs``, an array of (start, period, length)
    in words, by start and period; it is empty where a text has none.

    Runs may overlap; a word goes if it lies after the first period of any of them.
    Words stand between ASCII white space.  Null and empty texts have none.  Repeated
    rows, and rows with a null key, come back like all others.
    """
    docs = identified(docs, key, text)
    runs = runs_of(docs)
    after = F.transform("runs", lambda r: F.struct((r["start"] + r["period"]).alias("first"), (r["length"] - r["period"]).alias("length")))
    found = without_ranges(docs, runs.withColumn("ranges", after))
    return found.withColumn("runs", F.coalesce("runs", F.array().cast(found.schema["runs"].dataType))).withColumnsRenamed({"key": key, "text": text})
