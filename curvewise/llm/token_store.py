"""Token ids of a corpus in binary files, with constant-time access by key.

A store is a folder:

* ``ids/*.bin``: the ids of documents in ascending key order, as raw
  little-endian integers of 2 or 4 bytes, nothing between them.  Training code
  can map them as one array.
* ``shards`` (Parquet): the files that count, in order, with the ids before each.
* ``index/*.npz``: minimal perfect hash tables, one per bucket of keys.  A key
  leads to its slot without a search; the slot holds a fingerprint of the key,
  the file, the place in it and the number of ids.

Tasks name their files anew at each attempt and the tables name those of the
attempts that ended, so a task that is lost or runs twice does no harm.
Files are written through ``pyarrow.fs``: local or network folders, S3, HDFS.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvewise.llm.pretokens import TextEncoder, byte_symbols, mix, texts_of

# Keys of one hash table, and bits per key that a level of it offers.
BUCKET_KEYS = 500_000
SPACE = 2


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


class LibraryWords:
    """Encodes distinct words with the model of a ``tokenizers`` file."""

    def __init__(self, file_text: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(file_text)
        self.model = tokenizer.model
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.size = tokenizer.get_vocab_size()
        self.symbols = {b: s for b, s in byte_symbols().items() if chr(b) != s}

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize, symbols = self.model.tokenize, self.symbols
        ids = [[t.id for t in tokenize(w.encode("utf-8", "replace").decode("latin-1").translate(symbols))]
               for w in words]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for own in ids for i in own), np.uint32, int(counts.sum())), counts


class PerfectHash:
    """A minimal perfect hash of distinct (64-bit, 32-bit) key hashes.

    Keys are thrown into a bit array; those alone on their bit keep it, the
    others go on to a smaller array, until none is left.  A key's slot is the
    number of bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.levels = np.concatenate([[0], np.cumsum(sizes)])
        words = np.bitwise_count(np.packbits(bits).astype(np.uint8)).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(words)])

    @staticmethod
    def place(key: np.ndarray, tag: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(key + seed ^ mix(tag + seed)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, key: np.ndarray, tag: np.ndarray) -> PerfectHash:
        sizes, bits, level = [], [], 0
        while len(key):
            size = max(8, SPACE * len(key) + 7 & ~7)
            at = cls.place(key, tag, level, size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            key, tag, level = key[~alone[at]], tag[~alone[at]], level + 1
        return cls(np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool))

    def slots(self, key: np.ndarray, tag: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that certainly aren't held."""
        out, open_ = np.full(len(key), -1), np.arange(len(key))
        for level, size in enumerate(self.sizes):
            at = self.place(key[open_], tag[open_], level, int(size)) + self.levels[level]
            found = self.bits[at]
            hit = at[found]
            byte = hit >> 3
            inside = np.cumsum(self.bits.reshape(-1, 8)[byte], 1)[np.arange(len(hit)), hit & 7]
            out[open_[found]] = self.before[byte] + inside - 1
            open_ = open_[~found]
        return out


def key_hashes(key: str | Column) -> tuple[Column, Column]:
    """The 64-bit hash and the 32-bit fingerprint of a key."""
    text = (F.col(key) if isinstance(key, str) else key).cast("string")
    return F.xxhash64(text), F.hash(text)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = 0) -> None:
    """Encode each text with the ``tokenizers`` library and write a store to ``path``.

    ``end_id`` follows each document.  A null text counts as empty, so it has
    the end id alone.  Rows with a null key come first and can't be looked up;
    of rows that share a key all are written and the first is found.  An empty
    table gives a store without files.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    root = path.rstrip("/")
    system, folder = open_folder(f"{root}/ids")
    system.create_dir(folder)
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = LibraryWords(spec)
        encoder = TextEncoder(library.special, library)
        kind = "<u2" if library.size <= 1 << 16 else "<u4"
        name, out, place = f"{uuid.uuid4().hex}.bin", None, 0
        try:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    if out is None:
                        target, base = open_folder(f"{root}/ids/{name}")
                        out = target.open_output_stream(base)
                    ids, counts = encoder.encode(texts_of(part.column(1)))
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    out.write(ids.astype(kind).tobytes())
                    counts = counts + 1
                    first = place + np.cumsum(counts) - counts
                    place += int(counts.sum())
                    n = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(2), pa.array([name] * n), pa.array([int(kind[-1])] * n, pa.int32()),
                         pa.array(first, pa.int64()), pa.array(counts, pa.int64())],
                        names=["key", "part", "file", "width", "place", "n_tokens"])
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    written = (ordered.sortWithinPartitions("key").withColumn("part", F.spark_partition_id())
               .mapInArrow(run, f"key {key_type}, part int, file string, width int, place long, n_tokens long"))
    written.write.parquet(f"{root}/documents")

    spark = docs.sparkSession
    entries = spark.read.parquet(f"{root}/documents")
    # One row per file, so a single window over them stays small.
    files = entries.groupBy("part", "file", "width").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files.select("file", "width", before.alias("ids_before"), "n",
                 F.row_number().over(Window.orderBy("part")).alias("shard")).write.parquet(f"{root}/shards")
    _write_index(spark, root, entries)


def _write_index(spark: SparkSession, root: str, entries: DataFrame) -> None:
    long_hash, tag = key_hashes("key")
    buckets = entries.count() // BUCKET_KEYS + 1
    system, folder = open_folder(f"{root}/index")
    system.create_dir(folder)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shard", "place"]).drop_duplicates(["hash", "tag"])
        key, tag = rows["hash"].to_numpy().view(np.uint64), rows["tag"].to_numpy(np.int64).view(np.uint64)
        table = PerfectHash.build(key, tag)
        order = np.argsort(table.slots(key, tag))
        buffer, name = io.BytesIO(), f"{uuid.uuid4().hex}.npz"
        np.savez(buffer, sizes=table.sizes, bits=np.packbits(table.bits), tag=rows["tag"].to_numpy(np.int32)[order],
                 **{c: rows[c].to_numpy()[order] for c in ("shard", "place", "n_tokens")})
        target, base = open_folder(f"{root}/index/{name}")
        with target.open_output_stream(base) as out:
            out.write(buffer.getvalue())
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "index_file": [name]})

    files = spark.read.parquet(f"{root}/shards")
    (entries.where(F.col("key").isNotNull()).join(files.select("file", "shard"), "file")
     .select(long_hash.alias("hash"), tag.alias("tag"), "shard", "place", "n_tokens",
             F.pmod(long_hash, F.lit(buckets)).alias("bucket"))
     .groupBy("bucket").applyInPandas(build, "bucket long, index_file string")
     .withColumn("buckets", F.lit(buckets)).write.parquet(f"{root}/buckets"))


def read_tokens(keys: DataFrame, path: str, key: str = "doc_id", keep_ids: bool = True) -> DataFrame:
    """Look up each key in a store.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and,
    with ``keep_ids``, ``ids``.  Keys that the store doesn't hold, null among
    them, give no row; a key asked for twice gives two.
    """
    spark, root = keys.sparkSession, path.rstrip("/")
    buckets = spark.read.parquet(f"{root}/buckets")
    count = buckets.select("buckets").first()
    long_hash, tag = key_hashes("key")
    key_type = keys.schema[key].dataType.simpleString()

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        system, base = open_folder(f"{root}/index/{rows['index_file'].iloc[0]}")
        with system.open_input_stream(base) as source:
            held = dict(np.load(io.BytesIO(source.read())))
        table = PerfectHash(held["sizes"], np.unpackbits(held["bits"]).astype(bool))
        slot = table.slots(rows["hash"].to_numpy().view(np.uint64), rows["tag"].to_numpy(np.int64).view(np.uint64))
        good = (slot >= 0) & (held["tag"][slot] == rows["tag"].to_numpy())
        return pd.DataFrame({"key": rows["key"][good], **{c: held[c][slot[good]] for c in ("shard", "place", "n_tokens")}})

    fields = [f"{key} {key_type}", "start long", "n_tokens long", "ids_crc32 long"] + ["ids array<long>"] * keep_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            out: list[list] = [[], []]
            columns = [batch.column(c).to_pylist() for c in ("file", "width", "place", "n_tokens")]
            for file, width, place, n in zip(*columns):
                if file != name:
                    system, base = open_folder(f"{root}/ids/{file}")
                    name, source = file, system.open_input_file(base)
                ids = np.frombuffer(source.read_at(n * width, place * width), f"<u{width}").astype("<u4")
                out[0].append(zlib.crc32(ids.tobytes()))
                if keep_ids:
                    out[1].append(ids.astype(np.int64))
            arrays = [batch.column("key"), pa.array(np.add(batch.column("ids_before"), batch.column("place")), pa.int64()),
                      batch.column("n_tokens"), pa.array(out[0], pa.int64())]
            if keep_ids:
                arrays.append(pa.array(out[1], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.split(" ")[0] for f in fields])

    asked = (keys.select(F.col(key).alias("key")).where(F.col("key").isNotNull())
             .select("key", long_hash.alias("hash"), tag.alias("tag"),
                     F.pmod(long_hash, F.lit(count[0] if count else 1)).alias("bucket")))
    found = (asked.join(buckets, "bucket").groupBy("bucket")
             .applyInPandas(find, f"key {key_type}, shard int, place long, n_tokens long"))
    # Neighbours in a file are read together, and a large file by many tasks.
    return (found.join(spark.read.parquet(f"{root}/shards").drop("n"), "shard")
            .repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
            .select("key", "file", "width", "place", "n_tokens", "ids_before").mapInArrow(read, ", ".join(fields)))
