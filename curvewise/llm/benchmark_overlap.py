"""Finding benchmark items inside documents.

Items are short and documents may be very long, so the two have little of
their union in common and plain MinHash would miss them.  The search therefore
goes by the size of the document: one of n shingles is cut into about n / 2
bins by hash and keeps the least hash of each bin.  A shingle of an item that
stands in the document is then kept with a chance of about 0.4, whatever the
document's size, so that an item of over twenty shingles is met.  Each such
item is sketched once for every size class.  Shorter items could be missed that
way, so their hashes are looked for among all hashes of the documents: a document
with four fifths of n shingles has one of any n / 5 + 1 of them, so those in the
fewest items will do.  Pairs that share a hash are candidates, and the shingles
themselves decide.  An item of under five words is one shingle by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.llm.quality_rules import WINDOW, bind, window_hashes, windows, words_of

BIN_LOAD = 2
MAX_CLASS = 40
# Items of up to so many shingles are looked for by all of them.
SHORT_ITEM = 20
# Rows of the items' hashes sent to every executor; beyond this the join is a shuffled one.
BROADCAST_SKETCHES = 1_000_000


def size_class(hashes: Column) -> Column:
    """log2 of the number of bins."""
    return F.greatest(F.lit(0), F.ceil(F.log2(F.size(hashes) / F.lit(BIN_LOAD)))).cast("int")


def bin_minima(hashes: Column, bins: Column) -> Column:
    """The least hash of each of 2**bins bins; a bin is the hashes with the same leading bits."""
    bin_of = lambda h: F.call_function("shiftright", h, F.lit(64) - bins)
    return F.when(bins == 0, F.array(F.array_min(hashes))).otherwise(bind(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, k: (k == 0) | (bin_of(h) != bin_of(F.get(s, k - 1))))))


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words, or null for a text of fewer."""
    return window_hashes(words_of(F.lower(text)))


def sketch(hashes: Column, bins: Column) -> Column:
    """The kept hashes, each with the size class that it belongs to."""
    return F.transform(bin_minima(hashes, bins), lambda m: F.struct(bins.alias("class"), m.alias("hash")))


def runs_of_words(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))


def spaced(words: Column) -> Column:
    """The words with a blank on either side of each."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def rarest_hashes(items: DataFrame, threshold: float) -> DataFrame:
    """As many hashes of each item, those in the fewest items first, as leave no match without one of them."""
    hashes = items.select("item_id", F.explode(F.array_distinct(shingle_hashes(F.col("item_text")))).alias("hash"))
    ranked = (hashes.join(hashes.groupBy("hash").agg(F.count("*").alias("items")), "hash")
              .groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("items", "hash"))).alias("ranked")))
    needed = F.size("ranked") - F.ceil(F.size("ranked") * F.lit(threshold) - 1e-9).cast("int") + 1
    return ranked.select("item_id", F.explode(F.slice("ranked", F.lit(1), needed)).alias("r")).select("item_id", "r.hash")


def exact_shingles(text: Column) -> Column:
    return bind(words_of(F.lower(text)), lambda w: F.array_distinct(
        windows(w, lambda i: F.array_join(F.slice(w, i + 1, WINDOW), " "))))


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it contains ``threshold`` or more.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` of the item (distinct runs of
    five words, case aside), ``n_found`` of them in the document and
    ``containment``.  An item of one to four words is found where they stand in a row.
    Null texts and texts without words match nothing.  Repeated rows count once; an
    item that repeats under another id gives a pair for each.
    """
    items = (items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("item_text")).distinct())
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    of_text = bind(shingle_hashes(F.col("text")), lambda h: bind(size_class(h), lambda bins: sketch(h, bins)))
    sketched = texts.select("doc_id", F.inline(of_text))
    of_item = bind(shingle_hashes(F.col("item_text")), lambda h: F.when(h.isNotNull(), F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(MAX_CLASS)), lambda bins: sketch(h, bins)))))
    short = F.size(F.array_distinct(shingle_hashes(F.col("item_text")))) <= SHORT_ITEM
    sketches = items.where(~short).select("item_id", F.inline(of_item))
    hashes = rarest_hashes(items.where(short), threshold)

    def meet(own: DataFrame, wanted: DataFrame, on: list[str]) -> DataFrame:
        if wanted.count() <= BROADCAST_SKETCHES:
            wanted = F.broadcast(wanted)
        return own.join(wanted, on).select("doc_id", "item_id")

    every = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"))).alias("hash"))
    pairs = meet(sketched, sketches, ["class", "hash"]).union(meet(every, hashes, ["hash"]))
    few_words = items.withColumn("words", words_of(F.lower("item_text"))).where(F.size("words").between(1, WINDOW - 1))
    for length in [r[0] for r in few_words.select(F.size("words")).distinct().collect()]:
        own = texts.select("doc_id", F.explode(bind(words_of(F.lower("text")), lambda w: runs_of_words(w, length))).alias("hash"))
        looked_for = few_words.where(F.size("words") == length).select("item_id", F.explode(runs_of_words(F.col("words"), length)).alias("hash"))
        pairs = pairs.union(meet(own, looked_for, ["hash"]))
    pairs = pairs.distinct()
    # Items are few and short: each document met gets the texts of its items.
    wanted = pairs.join(items, "item_id").groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "item_text")).alias("items"))
    words = words_of(F.lower("item.item_text"))
    whole = F.col("shingles").isNull()
    stands = F.contains(spaced(words_of(F.lower("text"))), spaced(words)).cast("int")
    found = F.when(whole, stands).otherwise(F.coalesce(F.size(F.array_intersect("own", "shingles")), F.lit(0)))
    checked = (texts.join(wanted, "doc_id").withColumn("own", exact_shingles(F.col("text")))
               .select("doc_id", "text", "own", F.explode("items").alias("item"))
               .withColumn("shingles", exact_shingles(F.col("item.item_text")))
               .select("doc_id", "item.item_id", F.when(whole, 1).otherwise(F.size("shingles")).cast("long").alias("n_shingles"),
                       found.cast("long").alias("n_found")))
    return (checked.withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("containment") >= threshold).distinct())
