"""Finding personal data: mail addresses, network addresses, payment cards, phone numbers.

Spans that keep their kind's strict form count always.  Looser spans, such as a
mail address written with "(at)" or a phone number without its country, are
judged by weak supervision.  Three labelers vote for or against every such span,
or abstain: its form, lists of known values, and the words before it.
Expectation-maximisation over the spans of the corpus estimates how far each
labeler can be trusted, and with that how likely each combination of votes means
personal data.  A classifier over the votes, the span's length and the word before
it is then trained on these likelihoods.  Spans of strict form teach both how lists
and words speak for real data.

Texts are searched with Spark's own expressions.  The driver sees only how often
each combination of votes, length and hashed word occurs, a bounded number of rows
for any corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.llm.quality_rules import bind

KINDS = ("email", "ip", "card", "phone")

# The strict forms.  A match may begin where a run of its characters begins or
# where the last match ended; that finds the same spans as a search from every
# character, in linear time.  "++" keeps long runs from being tried again.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms that the labelers judge.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?:\x20?[(\[{]\x20?(?:at|@)\x20?[)\]}]\x20?|\x20(?:at|@)\x20)[a-z0-9-]{1,63}+"
             r"(?:(?:\.|\x20?[(\[{]\x20?(?:dot|\.)\x20?[)\]}]\x20?|\x20dot\x20)[a-z0-9-]{1,63}+){1,8}",
    "ip": r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}|[0-9]{1,3}(?:[(\[]\.[)\]][0-9]{1,3}){3})(?![0-9A-Za-z:])",
    "card": r"(?<![0-9.+-])[0-9]{4}([\x20._/-]{1,3})[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?(?![0-9])",
    "phone": r"(?<![0-9A-Za-z+.,:/#_-])(?:\([0-9]{2,5}\)\x20?[0-9]{2,8}(?:[\x20./-][0-9]{2,8}){0,3}"
             r"|[0-9]{2,5}(?:[\x20./-][0-9]{2,8}){1,4}|[0-9]{7,13})(?![0-9A-Za-z_-]|[.,:/][0-9])",
}
# How such a value is written when it is real; the form of a card number is its check digit.
FORM = {
    "email": r"(?i)[(\[{]|\x20dot\x20",
    "ip": r"^(?:[0-9A-Fa-f]+(?::[0-9A-Fa-f]+){7}|(?!.*::.*::).*::.*|(?:(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])(?:\W+|$)){4})$",
    "phone": r"^(?:\([0-9]+\)|0[0-9]|[0-9]{3}([\x20./-])[0-9]{3}\1[0-9]{4}$|[0-9]{10}$)(?!.{20})",
}
# Known values: endings of mail addresses (two letters are a country's), networks that aren't
# private or for examples, the number ranges of card issuers, and the calling codes of countries
# or, for numbers without one, the area codes that can be dialled.
GENERIC_ENDINGS = ("com org net edu gov mil int info biz name pro mobi jobs travel coop museum aero asia cat tel post "
                   "app dev online site shop store blog cloud email tech").split()
CALLING_CODES = (r"1|7|2(?:[07]|[1-689][0-9])|3(?:[0-469]|[578][0-9])|4(?:[013-9]|2[013])|5(?:[1-8]|[09][0-9])"
                 r"|6(?:[0-6]|[7-9][0-9])|8(?:[1246]|[058][0-9])|9(?:[0-58]|[679][0-9])")
KNOWN = {
    "email": r"(?i)(?:[^a-z0-9-])(?:[a-z]{2}|" + "|".join(GENERIC_ENDINGS) + ")$",
    "ip": r"(?i)^(?!0|10\D|127\D|192\D+168\D|169\D+254\D|172\D+(?:1[6-9]|2[0-9]|3[01])\D|fe80|f[cd]|2001:0?db8)(?:[23][0-9a-f]{3}:|[0-9]{1,3}\W)",
    "card": r"^(?:4|5[0-8]|2[2-7]|3[0-9]|6)",
    "phone": rf"^(?:(?:\+|00)(?:{CALLING_CODES})|\(?0[1-9]|\(?[2-9](?!11)[0-9]{{2}}\W*[2-9][0-9]{{2}}\W*[0-9]{{4}}$)",
}
# Words that announce such a value, in the languages of the corpus, and words that announce another number.
CONTEXT = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|schreib|correo|courriel|contacto|escrib",
    "ip": "ip|ipv4|ipv6|address|server|host|client|login|adresse|direcci",
    "card": "card|visa|mastercard|amex|credit|debit|payment|paid|karte|carte|tarjeta",
    "phone": r"phone|telephone|tel|call|fax|mobile|cell|dial|ring|text|whatsapp|sms|telefon|handy|anruf|appel|portable|m[oó]vil|tel[eé]f|llam",
}
OTHERWISE = ("part|order|invoice|ref|reference|isbn|issn|version|date|dated|serial|sku|item|model|page|pages|lot|batch|code|"
             "ticket|case|article|time|look|arrive|teil|bestell|rechnung|datum|seite|pi[eè]ce|commande|facture|pedido|factura|fecha")
CONTEXT_CHARS = 40
VOTES = ("form", "known", "context")
ABSTAIN = -1
WORD_BUCKETS = 64


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs of ``start`` and ``end`` (code points), ``value`` and the text ``before``."""
    def place(found: Column, between: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.array().cast(
            "array<struct<start:int,end:int,value:string,before:string>>").alias("spans"))

        def step(a: Column, i: Column) -> Column:
            piece, value = F.get(between, i), F.get(found, i)
            begin = a["end"] + F.length(piece)
            return F.struct((begin + F.length(value)).alias("end"), F.concat(a["spans"], F.array(F.struct(
                begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value"),
                F.right(piece, F.lit(CONTEXT_CHARS)).alias("before")))).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda a: a["spans"])

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, bind(F.split(text, pattern, -1), lambda between: place(found, between))).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")))


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check: every second one from the right counts double."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d) % 10 == 0


def strict_form(kind: str, value: Column) -> Column:
    """What a match must fulfil beyond its pattern."""
    n_digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": F.when(n_digits.between(13, 19), luhn(value)).otherwise(False),
        "phone": n_digits.between(9, 15),
    }[kind]


def context_vote(kind: str, before: Column) -> Column:
    """The vote of the last word before the span that announces something."""
    last = F.regexp_extract(before, rf"(?is).*(?<!\p{{L}})({CONTEXT[kind]}|{OTHERWISE})", 1)
    return F.when(last == "", ABSTAIN).otherwise(last.rlike(rf"(?i)^(?:{CONTEXT[kind]})$").cast("int"))


def voted(kind: int, spans: Column, strict: bool) -> Column:
    """Each span with its kind, the labelers' votes (1, 0 or ``ABSTAIN``), its length and the word before it."""
    name = KINDS[kind]

    def votes(s: Column) -> Column:
        form = F.lit(ABSTAIN) if strict else (luhn(s["value"]) if name == "card" else s["value"].rlike(FORM[name])).cast("int")
        word = F.lower(F.regexp_extract(s["before"], r"(\p{L}+)\P{L}*$", 1))
        return F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(strict).alias("strict"),
            form.alias("form"), s["value"].rlike(KNOWN[name]).cast("int").alias("known"), context_vote(name, s["before"]).alias("context"),
            F.floor(F.log2(s["end"] - s["start"] + F.lit(1))).cast("int").alias("size"),
            F.when(word == "", -1).otherwise(F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS))).cast("int").alias("word"))

    return F.transform(spans, votes)


def candidates(text: Column) -> Column:
    """Strict and loose spans of all kinds by kind and start; loose ones only where no strict one is."""
    def strict_spans(name: str) -> Column:
        return F.filter(matches(text, STRICT[name]), lambda s: strict_form(name, s["value"]))

    strict = F.concat(*[voted(k, strict_spans(name), True) for k, name in enumerate(KINDS)])
    loose = F.concat(*[voted(k, matches(text, LOOSE[name]), False) for k, name in enumerate(KINDS)])
    return bind(strict, lambda own: bind(loose, lambda more: F.when(F.size(more) == 0, own).otherwise(F.array_sort(F.concat(
        own, F.filter(more, lambda m: ~F.exists(own, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))))))))


def logistic(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def estimate(counts: dict[tuple, int], certain: dict[tuple, int] | None = None, rounds: int = 50) -> dict[tuple, float]:
    """The likelihood of personal data for each (kind, votes...), by expectation-maximisation.

    Labelers err independently; each kind has its own error rates and share of
    personal data.  A vote is 1, 0 or ``ABSTAIN``, which says nothing.  ``certain``
    counts the votes on spans known to be personal data.  Labelers that voted on these
    recognise personal data as often as they did there; otherwise two labelers that look
    at the same digits would outvote the words before them.  The start is the share of
    votes in favour.
    """
    def first(votes: tuple) -> float:
        cast = [v for v in votes if v != ABSTAIN]
        return (sum(cast) + 0.5) / (len(cast) + 1)

    chance = {p: first(p[1:]) for p in counts}
    for _ in range(rounds):
        new = {}
        for kind in {p[0] for p in counts}:
            own = {p: n for p, n in counts.items() if p[0] == kind}
            yes = {p: n * chance[p] for p, n in own.items()}
            no = {p: n - yes[p] for p, n in own.items()}
            sure = {p: n for p, n in (certain or {}).items() if p[0] == kind}

            def rate(rows: dict[tuple, float], v: int) -> float:
                return ((sum(n for p, n in rows.items() if p[1 + v] == 1) + 1)
                        / (sum(n for p, n in rows.items() if p[1 + v] != ABSTAIN) + 2))

            rates = [(rate(sure if any(p[1 + v] != ABSTAIN for p in sure) else yes, v), rate(no, v)) for v in range(len(VOTES))]
            for p in own:
                odds = math.log((sum(yes.values()) + 1) / (sum(no.values()) + 1))
                for vote, (a, b) in zip(p[1:], rates):
                    if vote != ABSTAIN:
                        odds += math.log(a / b if vote else (1 - a) / (1 - b))
                new[p] = logistic(odds)
        chance = new
    return chance


def train_classifier(counts: dict[tuple, int], chance: dict[tuple, float],
                     certain: dict[tuple, int] | None = None) -> dict[tuple, float]:
    """Naive Bayes over the kind, the votes and what else is known of a span, from (kind, votes..., more...) counts.

    The likelihoods of :func:`estimate` are its labels; ``certain`` ones are personal
    data.  Returns the probability of personal data for each combination in ``counts``.
    """
    share: dict = defaultdict(lambda: [1.0, 1.0])
    seen: dict = defaultdict(lambda: [1.0, 1.0])
    total: dict = defaultdict(lambda: [2.0, 2.0])
    features = lambda p: [(p[0], i, v) for i, v in enumerate(p[1:]) if i >= len(VOTES) or v != ABSTAIN]

    def learn(p: tuple, yes: float, no: float) -> None:
        for f in features(p):
            for table, name in ((seen, f), (total, f[:2])):
                table[name][0] += yes
                table[name][1] += no

    for p, n in counts.items():
        likely = chance[p[:1 + len(VOTES)]]
        share[p[0]][0] += n * likely
        share[p[0]][1] += n * (1 - likely)
        learn(p, n * likely, n * (1 - likely))
    for p, n in (certain or {}).items():
        learn(p, n, 0)
    out = {}
    for p in counts:
        odds = math.log(share[p[0]][0] / share[p[0]][1])
        for f in features(p):
            odds += math.log(seen[f][0] / total[f[:2]][0]) - math.log(seen[f][1] / total[f[:2]][1])
        out[p] = logistic(odds)
    return out


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", sure: float = 0.9) -> DataFrame:
    """One row per input row: ``key``, ``strict`` and ``spans``.

    Both are arrays of ``kind``, ``start`` and ``end`` (code points, end
    exclusive), by kind in the order of ``KINDS`` and then by start.  ``strict``
    has the spans of strict form; ``spans`` adds the looser ones that the
    classifier is ``sure`` of.  A null or empty text has none.  Repeated rows
    stay, other columns are ignored.
    """
    found = docs.select(key, candidates(F.coalesce(F.col(text), F.lit(""))).alias("found"))
    columns = ["kind", *VOTES, "size", "word"]
    rows = found.select(F.inline("found")).groupBy("strict", *columns).count().collect()
    counts = {strict: {tuple(r[c] for c in columns): r["count"] for r in rows if r.strict == strict} for strict in (True, False)}
    votes: dict[bool, dict[tuple, int]] = {True: defaultdict(int), False: defaultdict(int)}
    for strict, own in counts.items():
        for p, n in own.items():
            votes[strict][p[:1 + len(VOTES)]] += n
    chance = estimate(votes[False], votes[True])
    accepted = sorted(p for p, likely in train_classifier(counts[False], chance, counts[True]).items() if likely >= sure)
    code = lambda s: F.concat_ws(",", *[s[c].cast("string") for c in columns])
    trusted = [",".join(map(str, p)) for p in accepted]
    short = lambda spans: F.transform(spans, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    result = bind(candidates(F.coalesce(F.col(text), F.lit(""))), lambda found: F.struct(
        short(F.filter(found, lambda s: s["strict"])).alias("strict"),
        short(F.filter(found, lambda s: s["strict"] | code(s).isin(trusted))).alias("spans")))
    return docs.select(key, F.inline(F.array(result)))
