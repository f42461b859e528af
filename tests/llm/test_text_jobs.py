"""The text jobs against brute force, other libraries and round trips, on rows built here."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from curvewise.llm import queries
from curvewise.llm.benchmark_overlap import find_items
from curvewise.llm.bpe import encode_decode
from curvewise.llm.html_text import extract_text, visible_text
from curvewise.llm.language import identify_languages
from curvewise.llm.language_model import score_documents
from curvewise.llm.personal_data import estimate, find_personal_data, train_classifier
from curvewise.llm.quality_rules import default_rules, judge_quality, order_rules, text_counts
from curvewise.llm.site_lines import drop_site_lines
from curvewise.llm.token_store import PerfectHash, read_tokens, write_tokens

SCHEMA = "doc_id long, text string, lang string, source string, class int, hash string, key string"
ODD = ["", None, " \n\t ", "word", "a b c d e", "a b c d e", "'s ''ll don't'", "é 漢字 🙂 ß", "<|endoftext|> x <|endoftext|>",
       "x" * 3000, "ab " * 2000, "a b\x1cc\x85d", "\n\nline\n\nline\n", "1 2 3 " * 50]


def frame(spark, texts, first=0):
    """Documents with columns whose names clash with those that the jobs use inside."""
    return spark.createDataFrame([(i + first, t, None, "s", 1, "h", "k") for i, t in enumerate(texts)], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def prose(seed, n, letters="abcdefgh"):
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(queries.vocabulary_path())


def odd_texts():
    rng = random.Random(3)
    alphabet = " '\n\tstmdrevl aB1é!?. 　—"
    return ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(3000)]


def test_bpe_equals_the_library(spark, library):
    texts = odd_texts()
    found = rows(encode_decode(frame(spark, texts), queries.vocabulary_path(), keep_ids=True))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded == (text or "") == library.decode(ids, skip_special_tokens=False)


def test_token_store_round_trip(spark, library, scratch_dir):
    texts = odd_texts()
    docs = frame(spark, texts).repartition(3)
    write_tokens(docs, f"{scratch_dir}/store", queries.vocabulary_path())
    found, start = rows(read_tokens(docs, f"{scratch_dir}/store")), 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[i].start, found[i].ids) == (start, ids)
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert read_tokens(frame(spark, ["x"], first=10**6), f"{scratch_dir}/store").count() == 0


def test_token_store_of_nothing_and_of_repeated_keys(spark, scratch_dir):
    write_tokens(frame(spark, []), f"{scratch_dir}/none", queries.vocabulary_path())
    assert read_tokens(frame(spark, ["x"]), f"{scratch_dir}/none").count() == 0
    twice = frame(spark, ["x"]).union(frame(spark, ["x"])).union(frame(spark, ["x"]).selectExpr("null", "text", "lang", "source", "class", "hash", "key"))
    write_tokens(twice, f"{scratch_dir}/twice", queries.vocabulary_path())
    assert read_tokens(frame(spark, ["x"]), f"{scratch_dir}/twice").count() == 1


def test_perfect_hash_gives_each_key_its_own_slot():
    rng = np.random.default_rng(1)
    key, tag = rng.integers(0, 2**64, 5000, np.uint64), rng.integers(0, 2**32, 5000).astype(np.uint64)
    assert sorted(PerfectHash.build(key, tag).slots(key, tag)) == list(range(5000))


def test_visible_text_layout():
    page = """<!doctype html><title>no</title><style>p{}</style><h1>A &amp; B</h1><p>One <b>two</b>
      three<br>four<p>Five<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>
      <table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>b<td>22</table>
      <div hidden>no</div><p style="display: none">no<div class="hidden">yes</div><script>var a = "</p>"</script>end"""
    assert visible_text(page) == ("A & B\n\nOne two three\nfour\n\nFive\n\n- a\n- b\n  3. x\n  4. y\n\n"
                                  "Name       N\nlong name  1\nb          22\n\nyes\nend")


def test_only_hidden_elements_are_left_out():
    shown = ['<div style="overflow: hidden auto">a</div>', '<p style="color:red" title="a hidden gem">a</p>',
             '<p data-note="display:none">a</p>', '<p style="display:none; display:block">a</p>']
    hidden = ['<p hidden>a</p>', '<p style="color:red; DISPLAY : none !important">a</p>', "<p style='visibility:hidden'>a</p>",
              '<svg><g display="none"><text>a</text></g></svg>', "<svg><title>a</title></svg>"]
    assert [visible_text(x) for x in shown + hidden] == ["a"] * len(shown) + [""] * len(hidden)


def test_formulas_and_chart_labels_are_visible():
    assert visible_text("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><mspace/><annotation>x=2</annotation></math>.") == "So x=2."
    assert visible_text('<svg><title/><path d="M0"/><text x="1">May</text><text>June</text></svg><p>end') == "May June\n\nend"


def test_cells_that_span_rows_and_columns_keep_the_others_in_place():
    page = """<table><tr><th rowspan=2>Place<th colspan=2>Cases<th>Note<tr><td>May<td>June<td>x
      <tr><td>Northern<td>1<td>22<td>y<tr><td colspan=3>none at all here, really<td>z</table>"""
    assert visible_text(page).split("\n") == [
        "Place     Cases           Note",
        "          May  June       x",
        "Northern  1    22         y",
        "none at all here, really  z"]
    assert visible_text("<table>" + "<tr><td colspan=99999 rowspan=0>a" * 20_000 + "</table>").count("a") == 20_000


def test_labels_of_buttons_and_fields_are_visible():
    page = '<form>Name <input value="A &amp; B"><input type=hidden value=no><input type=submit value="Send"><input type=reset><button>Go</button></form>'
    assert visible_text(page) == "Name A & B Send Reset Go"


def test_visible_parts_of_hidden_elements_are_shown():
    assert visible_text('<div style="visibility:hidden">no<p style="visibility: visible">yes <b>too</b></p>no</div>end') == "yes too\nend"
    assert visible_text('<div style="display:none">no<p style="display:block; visibility:visible">no</p></div>end') == "end"
    assert visible_text('<ul><li style="visibility:hidden">no<li>yes</ul>') == "- yes"


def test_style_rules_of_the_page_are_followed():
    rules = """<style>/* .d{display:none} */ .x, p.y { color: red; display: none } #z{visibility:hidden}
      @media print { .d { display: none } } .x.w { display: block } div .d { display: none }</style>"""
    shown = ["<p class='d'>a</p>", "<div class='y'>a</div>", "<p class='w x'>a</p>", "<p class='x' style='display:block'>a</p>",
             "<!-- <style>p{display:none}</style> --><p>a</p>", "<style media=print>p{display:none}</style><p>a</p>"]
    hidden = ["<p class='q x'>a</p>", "<p class=y>a</p>", "<p id=z>a</p>", "<b>a</b><style>b{display:none}</style>"]
    assert [visible_text(rules + x) for x in shown + hidden] == ["a"] * len(shown) + [""] * len(hidden)


@pytest.mark.parametrize("piece", ["<div>a", "<b>a", "<", "<a ", "<a '", "<!--", "<td>x", "</p>", "<script>", "<ul><li>a"])
def test_visible_text_of_broken_pages(piece):
    assert visible_text(piece * 20_000).count("a") in (0, 20_000)


def test_pages_may_be_null_or_repeat(spark):
    found = extract_text(frame(spark, [None, "", "<p>x", "<p>x"]), key="doc_id", html="text").collect()
    assert [(r.text, r.n_lines) for r in found] == [("", 0), ("", 0), ("x", 1), ("x", 1)]


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    words = {"one": prose(1, 300, "abcdeft"), "two": prose(2, 300, "aeoklmz")}
    texts = [(i, " ".join(rng.choices(words[lang], k=rng.randint(3, 80))), lang)
             for i, lang in enumerate(["one", "two"] * 300)]
    texts += [(1000, None, "one"), (1001, "123 !?", "two"), (1002, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = rows(identify_languages(docs, train_on=docs.doc_id % 2 + docs.doc_id % 3 > 0))
    right = [found[i].lang_pred == lang for i, text, lang in texts[:600] if i % 6 == 0]
    assert sum(right) / len(right) > 0.97
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_is_learned_from_the_whole_text(spark):
    docs = spark.createDataFrame([(i, "1 " * 800 + "words", "en") for i in range(3)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify_languages(docs).collect()} == {"en"}


def test_language_without_labels(spark):
    assert {r.lang_pred for r in identify_languages(frame(spark, ["some text", None])).collect()} == {"und"}


def test_language_model_equals_plain_counts(spark):
    vocabulary = prose(4, 12)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(60)] + ["", None, "lonely", vocabulary[0]]
    for order in (1, 2, 3):
        found = rows(score_documents(frame(spark, texts).repartition(3), order=order))
        split = [(t or "").split() for t in texts]
        counts = [collections.Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in split]
        total, words = sum(counts, collections.Counter()), sum(map(len, split))
        for i, w in enumerate(split):
            def others(gram):
                return total[gram] - counts[i][gram]

            def log_score(gram):
                if len(gram) == 1:
                    return math.log(max(others(gram), 1) / words)
                if others(gram):
                    return math.log(others(gram) / others(gram[:-1]))
                return math.log(0.4) + log_score(gram[1:])

            expected = sum(log_score(tuple(w[max(0, k - order + 1):k + 1])) for k in range(len(w)))
            assert found[i].n_words == len(w) and found[i].log_score == pytest.approx(expected)


def test_registered_scores_use_two_words_of_context(spark, scratch_dir):
    docs = frame(spark, ["a b c d", "a b c e", "x b d a", "b d c a b"]).cache()
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found, expected = rows(queries.language_model_scores(spark, scratch_dir)), rows(score_documents(docs, order=3))
    assert {i: r.log_score for i, r in found.items()} == pytest.approx({i: r.log_score for i, r in expected.items()})
    assert found[0].log_score != pytest.approx(rows(score_documents(docs, order=2))[0].log_score)


def changed(words, share, seed):
    rng = random.Random(seed)
    return [w if rng.random() > share else "zz" + w for w in words]


def plain_similarity(a, b):
    """Jaccard similarity of the five-word shingles of two texts, counted as often as they occur."""
    sets = [collections.Counter(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)) for t in (a, b)]
    return (sets[0] & sets[1]).total() / (sets[0] | sets[1]).total()


def test_benchmark_items_in_long_documents(spark):
    items = [" ".join(prose(100 + k, 40)) for k in range(8)] + ["short item", None]
    long = prose(7, 20_000)
    texts = [" ".join(long[:9000] + items[0].split() + long[9000:]), " ".join(long[:3000]), items[1],
             " ".join(prose(8, 50) + items[2].split()[:38]), " ".join(prose(8, 50) + items[3].split()[:20]), None, "", "short item"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_items(frame(spark, texts).union(frame(spark, texts)), benchmark.union(benchmark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1), (3, 2), (7, 8)]
    assert {r.doc_id: r.n_found for r in found} == {0: 36, 2: 36, 3: 34, 7: 1}


def test_short_benchmark_items_are_all_found(spark):
    items = [" ".join(prose(300 + k, 5 + k % 5)) for k in range(60)]
    texts = [" ".join(prose(400 + k, 300) + [item] + prose(500 + k, 300)) for k, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_items(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(60)]


def test_benchmark_items_equal_brute_force(spark):
    """Items of one to thirty words, whole or in part; most share a phrase with all documents."""
    rng = random.Random(12)
    phrase = "which of the following is true about".split()
    items = [" ".join(phrase * (n > 8) + prose(600 + k, n)) for k, n in enumerate([1, 2, 3, 4, 5, 6, 9, 12, 18, 25] * 4)]
    texts = ["Who discovered penicillin first?"]
    for k in range(120):
        part = items[k % len(items)].split()
        gone = rng.randint(0, len(part) // 3)
        texts.append(" ".join(prose(k, rng.randint(0, 60)) + phrase + part[gone:] + prose(900 + k, 30)).upper())
    items += ["who discovered penicillin first?", "penicillin  first?", "cillin first?", "", None]

    def shingles(text, n=5):
        words = (text or "").lower().split()
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    expected = set()
    for i, item in enumerate(items):
        n = min(len((item or "").split()), 5)
        own = shingles(item, n) if n else set()
        expected |= {(d, i) for d, text in enumerate(texts) if own and len(own & shingles(text, n)) >= 0.8 * len(own)}
    found = find_items(frame(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 60


def test_site_lines(spark):
    pages = [("a", f"menu\ntext {i} of the page\n\nunlike the others {i * 7}") for i in range(20)]
    pages += [("b", f"page {i}\nmenu") for i in range(3)] + [("a", "copied page\nall of it")] * 10
    pages += [("a", None), (None, "menu\nx"), ("a", "")]
    docs = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pages)], "doc_id int, source string, text string, host string")
    found = rows(drop_site_lines(docs))
    assert found[0].text == "text 0 of the page\n\nunlike the others 0" and found[0].n_dropped == 1 and found[0].host == "x"
    assert all(found[i].text == f"page {i - 20}" and found[i].n_dropped == 1 for i in range(20, 23))
    assert all(found[i].text == pages[i][1] and not found[i].n_dropped for i in range(23, len(pages)))


def test_editions_of_an_article_on_a_small_site_keep_what_they_share(spark):
    """Two of 15 pages share eight paragraphs; all but one have the same menu."""
    article = "\n".join(" ".join(prose(i, 30)) for i in range(8))
    pages = [f"menu\npage {i} " + " ".join(prose(50 + i, 20)) for i in range(12)]
    pages += [f"menu\n{which} edition\n{article}" for which in ("first", "second")] + ["alone"]
    found = rows(drop_site_lines(frame(spark, pages)))
    assert [found[i].text for i in range(15)] == [p.removeprefix("menu\n") for p in pages]


def test_site_lines_of_short_pages_under_long_menus(spark):
    menu = "\n".join(f"a long entry of the menu, number {k}" for k in range(9))
    pages = [f"{menu}\nown {i}" for i in range(12)] + [menu]
    docs = spark.createDataFrame([(i, "a", p) for i, p in enumerate(pages)], "doc_id int, source string, text string")
    found = rows(drop_site_lines(docs))
    assert [found[i].text for i in range(13)] == [f"own {i}" for i in range(12)] + [menu]


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text):
    n = lambda s: sum(c.isdigit() for c in s)
    tests = {"email": (EMAIL, lambda s: True), "ip": (IP, lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (CARD, lambda s: 13 <= n(s) <= 19 and luhn(s)), "phone": (PHONE, lambda s: 9 <= n(s) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in tests.items()
            for m in pattern.finditer(text or "") if good(m[0])]


def test_personal_data_equals_plain_patterns(spark):
    """All values here are made up for the test."""
    rng = random.Random(11)
    pieces = ["a.b@c.de", "@", ".", "1", "23", "255.1.2.3", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0123",
              " ", "-", "x_y%z@q-r.com.org", "é🙂", "\n", "+", "(", ")", "0001.2.3.4", "call", "5500000000000004", "a@b", "..", "_%"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(3000)] + [None, "", "a" * 50_000, "1" * 50_000, "+1" + " " * 20_000]
    found = rows(find_personal_data(frame(spark, texts).repartition(4)))
    for i, text in enumerate(texts):
        strict = [tuple(s) for s in found[i].strict]
        assert strict == plain_spans(text), text
        assert set(strict) <= {tuple(s) for s in found[i].spans}


def test_votes_are_weighed_by_reliability():
    counts = {(0, 1, 1, 1): 900, (0, 1, 1, 0): 100, (0, 0, 0, 1): 300, (0, 0, 0, 0): 700, (0, 1, 0, 0): 10}
    chance = estimate(counts)
    assert chance[0, 1, 1, 0] > 0.9 and chance[0, 0, 0, 1] < 0.1
    sized = {(*p, 3): n for p, n in counts.items()}
    assert train_classifier(sized, chance)[0, 1, 1, 1, 3] > 0.9


def test_loose_personal_data_is_told_from_other_numbers(spark):
    """All names, addresses and numbers here are made up for the test."""
    rng = random.Random(21)
    number = lambda: f"{rng.randint(212, 989)}-{rng.randint(212, 989)}-{rng.randint(1000, 9999)}"
    phones = [rng.choice(["my phone is ", "call me on ", "Tel. "]) + number() for _ in range(300)]
    parts = [rng.choice(["part no. ", "order ", "invoice "]) + number() for _ in range(300)]
    dates = [f"as of 2020-0{rng.randint(1, 9)}-{rng.randint(10, 28)} all was well" for _ in range(300)]
    mails = [f"write to {w} (at) {v} dot {rng.choice(['com', 'org', 'de'])}" for w, v in zip(prose(5, 100), prose(6, 100))]
    places = [f"we met {w} at {v}.{u} they said" for w, v, u in zip(prose(7, 100), prose(8, 100), prose(9, 100, "xyzqw"))]
    strict = [f"phone +1 {number()}, mail {w}@{w}.com" for w in prose(10, 200)]
    texts = phones + parts + dates + mails + places + strict
    found = rows(find_personal_data(frame(spark, texts).repartition(4)))
    hits = [sum(bool(found[i].spans) for i in range(a, b)) for a, b in ((0, 300), (300, 600), (600, 900), (900, 1000), (1000, 1100))]
    assert hits[0] >= 270 and hits[3] >= 90, hits
    assert hits[1] <= 15 and hits[2] == 0 and hits[4] <= 5, hits
    start = texts[0].index(re.search("[0-9]", texts[0])[0])
    assert [tuple(s) for s in found[0].spans] == [("phone", start, len(texts[0]))]
    assert not any(r.strict for i, r in found.items() if i < 1100)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_equal_plain_ones(spark):
    rng = random.Random(12)
    texts = odd_texts()[:300] + ["".join(rng.choices(["a ", "b ", "c\n", "# ", "\n", "\x0b"], k=rng.randint(0, 60))) for _ in range(500)]
    texts += [" ".join(["the"] + prose(k, 60)) for k in range(20)]
    found = rows(judge_quality(frame(spark, texts).repartition(4)))
    for i, text in enumerate(texts):
        r, (n, chars, symbols, lines, repeated) = found[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and not (r.base_failed and r.kept)
    assert all(found[i].kept for i in range(800, 820))


def test_each_quality_rule_rejects_what_it_is_for(spark):
    good = " ".join(["the"] + prose(1, 60))
    bad = {"word_length": " ".join(x * 30 for x in "abcdefghijkl"), "symbols": " ".join(f"{w} #$%" for w in prose(2, 20)) + "###",
           "repeated_lines": "\n".join(["ab cd"] * 9 + prose(3, 3)) + " the " + " ".join(prose(5, 120)),
           "few_letters": " ".join(str(k * 7919) for k in range(1000, 1040)), "capitals": good.upper(),
           "no_common_word": " ".join(prose(6, 80, "kqxz"))}
    names = list(bad)
    counted = text_counts(frame(spark, [*bad.values(), good]))
    for i, (name, rule) in enumerate(default_rules().items()):
        verdicts = {r.doc_id: r.bad for r in counted.select("doc_id", rule.alias("bad")).collect()}
        assert verdicts[names.index(name)] and not verdicts[len(bad)], name
    kept = rows(judge_quality(frame(spark, [*bad.values(), good])))
    assert [kept[i].kept for i in range(len(bad) + 1)] == [False] * len(bad) + [True]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    sample = frame(spark, [" ".join(prose(k, 300)) for k in range(200)])
    dear = F.length(F.regexp_replace("text", r"(?:[a-z]+ ?){3}|\\s", "")) >= 0
    rules = {"rare": F.col("doc_id") == 0, "dear": dear, "cheap": F.col("doc_id") >= 0, "never": F.col("doc_id") < 0}
    assert order_rules(sample, rules)[0] == "cheap" and order_rules(sample, rules)[-1] == "never"
