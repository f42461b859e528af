"""Quality rules as a cascade that stops at the first rule a text fails.

Each rule is an expression that is true for texts to reject.  Its cost and the
share of texts that it rejects are measured on a sample, and the rules are then
asked in the order of rejections per cost, so that most texts to reject never
reach the dear rules.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent words of English, French, German and Spanish; running text has some.
COMMON_WORDS = ("the of and to in a is that it for was on are as with be at by this from "
                "le la les de des et un une est que qui dans pour "
                "der die das und ist zu den von mit nicht ein "
                "el los las en y por para del es se").split()


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The words of a text; none for a null or blank one."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE)).otherwise(F.array().cast("array<string>"))


def windows(items: Column, at) -> Column:
    """``at(i)`` for each place where a window of ``WINDOW`` items begins."""
    return F.when(F.size(items) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(items) - WINDOW), at))


def window_hashes(words: Column) -> Column:
    """The hash of each window of five words; null for fewer words."""
    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: windows(
        h, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))


def repeated_words(words: Column) -> Column:
    """Words that stand in a five-word window found twice or more, the first included.

    Hashes of the windows tell the texts without a repeat, which are most; the
    others are worked out on the words themselves.
    """
    def covered(starts: Column) -> Column:
        one = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, one, lambda a, s: F.struct(
            s.alias("last"), (a["n"] + F.least(F.lit(WINDOW), s - a["last"])).alias("n")), lambda a: a["n"])

    def found_twice(windows_: Column) -> Column:
        same = lambda s, x, k: F.get(s, k)["window"] == x["window"]
        return bind(F.array_sort(windows_), lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: F.coalesce(same(s, x, k - 1), F.lit(False)) | F.coalesce(same(s, x, k + 1), F.lit(False))),
            lambda x: x["start"])))

    def count(words: Column) -> Column:
        exact = windows(words, lambda i: F.struct(
            F.array_join(F.slice(words, i + 1, WINDOW), " ").alias("window"), i.alias("start")))
        repeats = bind(window_hashes(words), lambda h: F.size(F.array_distinct(h)) < F.size(h))
        return F.when(repeats, covered(found_twice(exact))).otherwise(F.lit(0).cast("long"))

    return bind(words, count)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    of_words = bind(words_of(value), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        "*", F.inline(F.array(of_words)),
    ).withColumns({
        "word_chars": F.length(F.regexp_replace(value, WHITE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(value, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})


def default_rules(text: str = "text") -> dict[str, Column]:
    """What running text doesn't look like.  Each is true for texts to reject.

    They read the columns of :func:`text_counts` and the text itself.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, ""))
    return {
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
        "symbols": F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") > 0.5 * F.size(F.split(value, "\n")),
        "few_letters": count(r"[^\p{L}]+") < 0.5 * F.col("word_chars"),
        "capitals": count(r"[^\p{Lu}]+") > 0.6 * count(r"[^\p{L}]+"),
        "no_common_word": (F.col("n_words") >= 50) & ~value.rlike(r"(?i)(?<!\p{L})(?:" + "|".join(COMMON_WORDS) + r")(?!\p{L})"),
    }


def rejections_per_second(sample: DataFrame, rules: dict[str, Column], repeats: int = 20) -> dict[str, float]:
    """The share of ``sample`` that each rule rejects, by the seconds it takes to ask it of all rows.

    A rule is asked ``repeats`` times of every row, and the time of the same job
    without a rule is taken off.  Of two runs the faster one counts, since the first
    also compiles the rule.
    """
    sample = sample.cache()
    total = max(sample.count(), 1)
    many = sample.withColumn("__again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def run(rule: Column) -> tuple[float, int]:
        job, times = many.agg(F.count(F.when(rule, 1))), []
        for _ in range(2):
            begin = time.perf_counter()
            rejected = job.first()[0]
            times.append(time.perf_counter() - begin)
        return min(times), rejected // repeats

    empty, _ = run(F.col("__again") < 0)
    measured = {name: run(rule) for name, rule in rules.items()}
    sample.unpersist()
    # Differences below a millisecond can't be told from chance.
    return {name: rejected / total / max(seconds - empty, 0.001) for name, (seconds, rejected) in measured.items()}


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """The rules by rejections per second on ``sample``, best first."""
    gain = rejections_per_second(sample, rules)
    return sorted(rules, key=lambda name: -gain[name])


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None, key: str = "doc_id", text: str = "text",
                  min_words: int = 10, max_repeated: float = 0.2, sample_rows: int = 1000) -> DataFrame:
    """One row per input row: ``key``, the five counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under ``min_words`` words or with over
    ``max_repeated`` of their words in repeated windows; a null or empty text is
    one of them.  ``kept`` holds for the others unless a rule rejects them; a
    rule that comes to null rejects nothing.  Repeated rows stay.  The order of
    the rules is measured on about ``sample_rows`` rows, drawn evenly from all.
    """
    docs = docs.select(key, text)
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1).repartition(8)
    counted = text_counts(docs, text)
    rules = default_rules(text) if rules is None else rules
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeated).cast("decimal(4,3)"))
    rejected = F.when(failed, True)
    for name in order_rules(text_counts(sample, text), rules):
        rejected = rejected.when(rules[name], True)
    return counted.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~rejected.otherwise(False)).alias("kept"))
