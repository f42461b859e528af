"""Language identification with a small convolutional network over bytes.

The network looks at windows of ``WINDOW`` bytes.  Filters of several widths
run over the bytes, the strongest answer of each filter in the window is kept,
and a softmax layer turns these into a probability for each language.  It is
trained with numpy on a bounded sample of labelled texts and then applied to
every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from curvewise.llm.pretokens import texts_of

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 8
UNKNOWN = "und"
TRAIN_BATCH = 64
CACHED = 64


@dataclass
class ByteNetwork:
    """The weights.  A filter of even width is a sum over byte pairs, so prediction reads tables of pairs."""

    languages: list[str]
    filters: dict[int, np.ndarray]    # width -> weights by place, byte and filter
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        return cls(languages, {w: rng.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                   rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def tables(self) -> dict[int, list[np.ndarray]]:
        """For each width, what each pair of bytes adds at each place: 65,536 rows a table."""
        return {w: [(t[i][:, None] + t[i + 1][None]).reshape(65536, FILTERS) for i in range(0, w, 2)]
                for w, t in self.filters.items()}

    def answers(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> Iterator[np.ndarray]:
        """For each width, every filter's answer at every place: (windows, places, filters)."""
        pair = windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]
        for w, parts in tables.items():
            n = windows.shape[1] - w + 1
            answer = parts[0].take(pair[:, :n], 0, mode="clip")
            for i, part in enumerate(parts[1:], 1):
                answer += part.take(pair[:, 2 * i:2 * i + n], 0, mode="clip")
            yield answer

    def features(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """The strongest answer of each filter in each window, at least 0.

        A few windows are done at a time, so that their answers stay in the processor's cache.
        """
        return np.maximum(np.concatenate(
            [np.concatenate([a.max(1) for a in self.answers(windows[at:at + CACHED], tables)], 1)
             for at in range(0, len(windows), CACHED)]), 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.weights + self.bias
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def cut(data: bytes, size: int = WINDOW) -> np.ndarray:
    """All windows of a text side by side, the last one filled up with zero bytes."""
    n = max(1, -(-len(data) // size))
    return np.frombuffer(data.ljust(n * size, b"\0"), np.uint8).reshape(n, size)


def train(texts: list[list[str]], labels: list[str], epochs: int = 6, seed: int = 0) -> ByteNetwork:
    """Fit the network by stochastic gradient descent (Adam) on random windows of the texts' pieces.

    Half of the windows are cut short, so that texts of a few words are known too.
    """
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    net = ByteNetwork.start(languages, seed)
    data, target = [[p.encode() for p in t] for t in texts], np.array([languages.index(x) for x in labels], int)
    values = [*net.filters.values(), net.weights, net.bias]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = rng.permutation(len(data))
        for at in range(0, len(order), TRAIN_BATCH):
            chosen = order[at:at + TRAIN_BATCH]
            windows = np.zeros((len(chosen), WINDOW), np.uint8)
            for row, i in enumerate(chosen):
                size = WINDOW if rng.random() < 0.5 else int(rng.integers(8, WINDOW))
                source = data[i][int(rng.integers(len(data[i])))]
                begin = int(rng.integers(0, max(1, len(source) - size)))
                piece = np.frombuffer(source[begin:begin + size], np.uint8)
                windows[row, :len(piece)] = piece
            answers = list(net.answers(windows, net.tables()))
            features = np.maximum(np.concatenate([a.max(1) for a in answers], 1), 0)
            where = [a.argmax(1) for a in answers]
            slope = net.probabilities(features)
            slope[np.arange(len(chosen)), target[chosen]] -= 1
            slope /= len(chosen)
            back = (slope @ net.weights.T) * (features > 0)
            slopes = []
            for k, w in enumerate(WIDTHS):
                own, change = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(net.filters[w])
                rows = np.arange(len(chosen))[:, None]
                for i in range(w):
                    np.add.at(change, (i, windows[rows, where[k] + i], np.arange(FILTERS)[None]), own)
                slopes.append(change)
            slopes += [features.T @ slope, slope.sum(0)]
            step += 1
            for value, s, m, v in zip(values, slopes, first, second):
                m += 0.1 * (s - m)
                v += 0.01 * (s * s - v)
                value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


# Texts looked at for each one wanted, since some have no letter.
SPARE = 4


def labelled_sample(docs: DataFrame, train_on: Column, per_language: int, key: str, text: str,
                    label: str, pieces: int, piece_chars: int) -> tuple[list[list[str]], list[str]]:
    """Pieces of at most ``per_language`` texts of each language, the first in the order of a hash.

    The pieces are drawn from the whole text; if none has a letter, the one from its first letter on is taken.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), F.col(key))
    places = F.greatest(F.lit(1), F.length(text) - piece_chars + 1)
    drawn = F.filter(F.transform(F.sequence(F.lit(1), F.lit(pieces)), lambda i: F.col(text).substr(
        (F.pmod(F.xxhash64(F.col(key), i), places) + 1).cast("int"), F.lit(piece_chars))), lambda p: p.rlike(r"\p{L}"))
    first = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{piece_chars - 1}}}", 0)
    labelled = docs.where(train_on & F.col(label).isNotNull())
    # Hashes under a share of their range leave some times the texts wanted, so no language fills a task.
    least = F.lit(False)
    for language, count in labelled.groupBy(label).count().collect():
        wanted = min(2**64 * SPARE * per_language // count, 2**64 - 1)
        least |= (F.col(label) == language) & (F.xxhash64(key) <= wanted - 2**63)
    rows = (labelled.where(least & F.col(text).rlike(r"\p{L}"))
            .select(label, key, F.when(F.size(drawn) > 0, drawn).otherwise(F.array(first)).alias("pieces"))
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
            .orderBy(label, "n").select("pieces", label).collect())
    return [r[0] for r in rows], [r[1] for r in rows]


def predict(docs: DataFrame, net: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of each whole text: ``key``, ``lang_pred`` and ``score``.

    The windows' probabilities are averaged.  A text that is null or has no
    letters is ``und`` with score 0.  Rows are handled one by one, so repeated
    ones stay and other columns don't matter.
    """
    key_type = docs.schema[key].dataType.simpleString()
    letter = regex.compile(r"\p{L}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.tables()
        for batch in batches:
            texts = texts_of(batch.column(1))
            held, sizes = [], []
            totals = np.zeros((len(texts), len(net.languages)))
            counts = np.zeros(len(texts))

            def flush() -> None:
                windows = np.concatenate(held)
                owner = np.repeat([i for i, _ in sizes], [n for _, n in sizes])
                for at in range(0, len(windows), 512):
                    own = owner[at:at + 512]
                    np.add.at(totals, own, net.probabilities(net.features(windows[at:at + 512], tables)))
                    np.add.at(counts, own, 1)
                held.clear()
                sizes.clear()

            for i, t in enumerate(texts):
                if net.languages and letter.search(t):
                    held.append(cut(t.encode("utf-8", "replace")))
                    sizes.append((i, len(held[-1])))
                    if sum(n for _, n in sizes[-64:]) > 4096 or len(sizes) >= 512:
                        flush()
            if held:
                flush()
            mean = totals / np.maximum(counts, 1)[:, None]
            best = mean.argmax(1) if net.languages else np.zeros(len(texts), int)
            known = counts > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([net.languages[b] if k else UNKNOWN for b, k in zip(best, known)]),
                 pa.array([min(1.0, float(mean[i, b])) if k else 0.0 for i, (b, k) in enumerate(zip(best, known))])],
                names=[key, "lang_pred", "score"])

    return docs.select(key, text).mapInArrow(run, f"{key} {key_type}, lang_pred string, score double")


def identify_languages(docs: DataFrame, train_on: Column | None = None, per_language: int = 1000,
                       key: str = "doc_id", text: str = "text", label: str = "lang", pieces: int = 4,
                       piece_chars: int = WINDOW) -> DataFrame:
    """Train on the labelled rows that ``train_on`` admits and predict every row.

    It learns from ``per_language`` texts of each language at most, and of each
    from ``pieces`` pieces of ``piece_chars`` characters, drawn from the whole text.
    Without any labelled text every prediction is ``und``.
    """
    sample = labelled_sample(docs, F.lit(True) if train_on is None else train_on, per_language, key, text, label,
                             pieces, piece_chars)
    return predict(docs, train(*sample), key, text)
