"""Repeated passages, periodic runs and whitened vectors against plain Python, on rows built here."""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from curvewise.llm.periodic_runs import collapse_runs, search_tiles
from curvewise.llm.pretokens import Powers
from curvewise.llm.repeated_passages import remove_repeated_passages
from curvewise.llm.whitening import whiten
from curvewise.llm.word_runs import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " \n\t ", "word", "a " * 23, "a " * 24, "a " * 100, "é 漢字\x1c🙂 " * 30, "x" * 3000, "a b\x85c " * 12]
SCHEMA = "doc_id long, text string, words int, digest string, first int, runs int"


def frame(spark, texts):
    """Documents with further columns whose names clash with those that the jobs use inside."""
    return spark.createDataFrame([(i, t, 1, "d", 2, 3) for i, t in enumerate(texts)], SCHEMA)


def words_of(text):
    return WORD.findall(text or "")


def without_repeats(texts, window):
    """The words that no repeated window covers."""
    split = [words_of(t) for t in texts]
    places = collections.Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    kept = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if places[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append(" ".join(x for i, x in enumerate(w) if i not in gone))
    return kept


def texts_with_shared_passages(seed, count, window):
    """Made-up texts: some hold passages of others, of about a window, or are copies."""
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefghij") + str(rng.randint(0, 30)) for _ in range(rng.randint(window - 2, 3 * window))] for _ in range(12)]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [str(rng.random())[:6] for _ in range(rng.randint(0, 2 * window))]
            part = rng.choice(passages)
            words += part[rng.randint(0, 3):rng.randint(window - 3, len(part))]
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in words))
    return texts + texts[:5]


@pytest.mark.parametrize("window, bits", [(35, 26), (35, 15), (12, 26), (5, 26)])
def test_repeated_passages_equal_plain_counting(spark, window, bits):
    """Also with a sketch so small that many windows share a cell."""
    texts = ODD + texts_with_shared_passages(window, 60, window) + ["a b c " * 40]
    found = {r.doc_id: r for r in remove_repeated_passages(frame(spark, texts).repartition(3), window, cell_bits=bits).collect()}
    for i, left in enumerate(without_repeats(texts, window)):
        assert (found[i].text, found[i].n_words) == (left, len(words_of(texts[i])))
        assert found[i].n_removed == len(words_of(texts[i])) - len(words_of(left))


def test_repeated_rows_and_null_keys_are_copies(spark):
    text = " ".join(str(i) for i in range(50))
    rows = [(1, text), (1, text), (None, text + " end"), (1, "another text"), (None, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, ""), (0, "end"), (1, ""), (1, ""), (1, "another text")]
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def plain_runs(words):
    """All runs by trying every period."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def periodic_texts(seed, count):
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 4)):
            piece = [rng.choice("ab") for _ in range(rng.choice([1, 2, 3, 5, 8, 16, 17, 31, 33, 64, 90]))]
            words += piece * rng.randint(1, 9) + piece[:rng.randint(0, len(piece))] + [rng.choice("abc") for _ in range(rng.randint(0, 40))]
        texts.append(" ".join(words))
    return texts


def test_tiles_give_the_same_parts_few_at_once():
    powers = Powers()
    words = word_hashes(pa.array(periodic_texts(5, 60)), powers)
    parts = [sorted(zip(*map(np.concatenate, zip(*search_tiles(*words, powers, n))))) for n in (1 << 22, 500)]
    assert parts[0] == parts[1] != []


def test_runs_equal_trying_every_period(spark):
    texts = ODD + periodic_texts(4, 250) + ["a b " * 3000, " ".join(random.Random(1).choice("ab") for _ in range(3000))]
    found = {r.doc_id: r for r in collapse_runs(frame(spark, texts).repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        runs = [tuple(r) for r in found[i].runs]
        if len(words) < 6000:
            assert runs == plain_runs(words)
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [tuple(r) for r in found[len(texts) - 2].runs] == [(0, 2, 6000)]


def test_runs_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a " * 30), (1, "a " * 30), (1, "b c " * 20), (None, "a " * 30), (None, None)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, len(r.runs)) for r in found) == [(0, "", 0), (0, "a", 1), (1, "a", 1), (1, "a", 1), (1, "b c", 1)]
    assert collapse_runs(frame(spark, [])).count() == 0


def test_whitened_vectors_against_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12)) * np.linspace(0.1, 2, 12)
    vectors[:, 3] = vectors[:, 4] * 2                       # no variance in one direction
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)] + [(1000 + i, v, 7) for i, v in enumerate(odd)] + [(0, vectors[0].tolist(), 7)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(3)).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    held = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert len(found) == 401 * len(held[0]) and held.shape[0] == 400
    assert (found.n == 401).all() and found.identity_error.max() < 1e-9
    expected = (x[:400] - x.mean(axis=0)) @ directions / np.sqrt(np.maximum(values, 1e-12))
    for k in range(11):
        sign = np.sign(held[0, k] * expected[0, k])
        np.testing.assert_allclose(held[:, k] * sign, expected[:, k], atol=1e-7)
        np.testing.assert_allclose(found.explained[found.component == k + 1], values[k] / values.sum(), rtol=1e-9)
    assert found.deviation[found.vec_id == 5].iloc[0] == ((401 * x[5] - x.sum(axis=0)) ** 2).sum()


def test_whitening_of_repeated_roots_and_flat_tables(spark):
    """A cross of unit vectors has one root four times; equal vectors have no variance."""
    cross = [(2 * k + s, [float((k == j) * (1 - 2 * s)) for j in range(4)]) for k in range(4) for s in range(2)]
    found = whiten(spark.createDataFrame(cross, "vec_id long, embedding array<float>")).toPandas()
    assert len(found) == 32 and found.identity_error.max() < 1e-12 and np.allclose(found.explained, 0.25)
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(flat).count() == whiten(flat.limit(0)).count() == 0


def test_whitening_keeps_very_large_entries_exact(spark):
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 0.5]), (3, [0.0, 1e300])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert set(found.component) == {1, 2} and found.deviation.isna().any() and found.identity_error.max() < 1e-4


def test_hashing_words_takes_memory_for_a_block_not_for_the_whole_column():
    texts = ["some words of a text " * 40_000, "", " \n ", "x" * 600_000 + " end"] * 4
    column = pa.array([*texts, None])
    tracemalloc.start()
    words, bounds = word_hashes(column, Powers())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * column.nbytes
    assert np.diff(bounds).tolist() == [200_000, 0, 0, 2] * 4 + [0]
    # A word has the same hash wherever it stands.
    assert len(np.unique(words)) == 7
    assert (words[:200_000].reshape(-1, 5) == words[:5]).all()
