"""The text jobs over a folder of tables, one function of (spark, folder) each.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text) and
``embeddings.parquet`` (vec_id, embedding).
Vocabulary files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise.llm.benchmark_overlap import find_items
from curvewise.llm.bpe import encode_decode
from curvewise.llm.html_text import extract_text
from curvewise.llm.language import identify_languages
from curvewise.llm.language_model import score_documents
from curvewise.llm.personal_data import KINDS, find_personal_data
from curvewise.llm.quality_rules import judge_quality
from curvewise.llm.repeated_passages import remove_repeated_passages
from curvewise.llm.site_lines import drop_site_lines
from curvewise.llm.token_store import read_tokens, write_tokens
from curvewise.llm.whitening import whiten
from curvewise.session import new_work_path


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under the runs of up to three words of all others."""
    return score_documents(documents(spark, folder), order=3)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to a token store, then look each document up in it."""
    path = new_work_path(spark, "tokens")
    docs = documents(spark, folder)
    write_tokens(docs, path, vocabulary_path())
    return read_tokens(docs, path, keep_ids=False)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the strict spans, and all spans."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(documents(spark, folder))
    return found.select(
        "doc_id", *map(number_of, KINDS), F.sha2(joined("strict"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, told by their id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, folder)
    found = identify_languages(docs, train_on=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def site_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_site_lines(documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_decode(documents(spark, folder), vocabulary_path())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    return judge_quality(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the 32 main components, whitened."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands word for word elsewhere, and a digest of the rest."""
    found = remove_repeated_passages(documents(spark, folder))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
