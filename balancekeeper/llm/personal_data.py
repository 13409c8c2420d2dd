"""Find personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the spans that are certain (``certain``). Looser ones propose further
candidates: digits that only look like a card or phone number, addresses with parts out of range,
and spelled-out addresses. Whether those are personal data is learned without labelled examples:

1. Three labelers vote on every candidate, certain ones included, or abstain: its form (checksum,
   ranges, number of digits), a gazetteer (top-level domains, reserved networks, card issuers,
   country codes) and the words around it.
2. Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler is.
3. The resulting probabilities train the final classifier, naive Bayes over the candidate's
   surroundings and shape, which also sees what no labeler looks at.

Everything runs as SQL expressions inside the JVM, one row per document and in one pass over the
texts; only the counts per vote pattern and feature bucket, a bounded table, reach the driver.

Rules: null texts are empty and have no spans. Offsets count code points, the end excluded. Spans of
one kind don't overlap; those of different kinds may. Repeated rows and ids are scored row by row.
Certain spans always stay. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancekeeper.llm.tables import written

KINDS = ["email", "ip", "card", "phone"]

# Each pattern starts only where no match of it could have begun earlier, which keeps the search
# linear in texts of any length; possessive quantifiers do the same for the Java stack.
_NAME, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{_NAME}){_NAME}{{1,64}}+ ?[(\[]at[)\]] ?{_HOST}++(?: ?(?:\.|[(\[]dot[)\]]) ?{_HOST}++)++(?!@)",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{2,5}\)|0[0-9]{1,4})[ /.-][0-9]{3,4}(?:[ /.-][0-9]{2,5}){1,3}(?![0-9])",
}
# A text without these characters holds no match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# Top-level domains that most addresses use, and those reserved for examples and tests.
COMMON_DOMAINS = ["com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at"]
UNUSED_DOMAINS = ["invalid", "test", "localhost", "local", "png", "jpg", "js"]
# First digits of card numbers by issuer: Visa, Mastercard, American Express, Discover, Diners Club, JCB.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|3[068]|35)"
# First digits of country calling codes.
CALLING_CODES = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
# Networks for private use, loopback, documentation and multicast.
RESERVED = r"^(0|10|127|192\.168|169\.254|192\.0\.2|198\.51\.100|203\.0\.113|22[4-9]|23[0-9]|24[0-9]|25[0-5])\."
# Words before or after a value that speak for and against personal data, in English, German, French and Spanish.
CUES = (r"(?i)\b(e-?mail|mail|contact|kontakt|correo|courriel|phone|tel|telefon|téléphone|teléfono|call|mobile|fax|"
        r"card|karte|carte|tarjeta|visa|mastercard|ip|address|adresse|client|user)\b")
COUNTER_CUES = r"(?i)\b(version|isbn|issn|doi|order|invoice|section|chapter|figure|table|rev|build|release|page|seed)\b"

CONTEXT = 24
FEATURE_BUCKETS = 1024
SPAN = "struct<kind:string,start:bigint,end:bigint,certain:boolean,votes:string,features:array<int>>"


def _starts(sizes: Column, hits: Column, block: int = 256) -> Column:
    """Where each hit starts: the gaps and hits before it, summed block by block."""
    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0).cast("long"), lambda n, x: n + x)

    def within(b: Column) -> Column:
        own = F.slice(sizes, b * block + 1, F.lit(block))
        return F.transform(F.array(total(F.slice(sizes, F.lit(1), b * block))), lambda before: F.transform(
            own, lambda _, i: before + total(F.slice(own, F.lit(1), i))))

    blocks = F.sequence(F.lit(0), F.floor((F.size(hits) - 1) / block).cast("int"))
    return F.when(F.size(hits) > 0, F.flatten(F.flatten(F.transform(blocks, within))))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, value, before, after), from the pieces between them."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(F.array(F.struct(gaps.alias("gaps"), hits.alias("hits"))), lambda m: _placed(m.gaps, m.hits))[0]


def _placed(gaps: Column, hits: Column) -> Column:
    first = F.char_length(gaps[0]).cast("long")
    steps = F.transform(hits, lambda h, i: (F.char_length(h) + F.char_length(gaps[i + 1])).cast("long"))
    return F.zip_with(_starts(steps, hits), F.transform(hits, lambda h, i: F.struct(
        h.alias("value"), F.right(gaps[i], F.lit(CONTEXT)).alias("before"), F.left(gaps[i + 1], F.lit(CONTEXT)).alias("after"))),
        lambda at, h: F.struct((first + at).alias("start"), h["value"].alias("value"), h["before"].alias("before"),
                               h["after"].alias("after")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def is_certain(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern passes the checks of its kind."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return passes_luhn(_digits(value))
    return F.length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, "-").when(yes, "+").otherwise("0")


def _votes(kind: str, m: Column, form: Column) -> Column:
    """One character for each labeler: + for personal data, - against it, 0 for no opinion."""
    value, digits = m["value"], _digits(m["value"])
    if kind == "email":
        domain = F.lower(F.regexp_extract(value, r"([A-Za-z0-9-]+)$", 1))
        known = _vote(domain.isin(COMMON_DOMAINS), domain.isin(UNUSED_DOMAINS))
    elif kind == "ip":
        known = _vote(F.lit(True), value.rlike(RESERVED))
    else:
        known = _vote(digits.rlike(ISSUERS if kind == "card" else CALLING_CODES), F.lit(False))
        known = F.when(known == "+", known).otherwise("-" if kind == "card" else "0")
    around = F.concat(m["before"], F.lit(" "), m["after"])
    return F.concat(form, known, _vote(around.rlike(CUES), around.rlike(COUNTER_CUES)))


def _features(kind: str, m: Column) -> Column:
    """Buckets of what the classifier sees; the first stands for the candidate as such."""
    shape = F.translate(F.regexp_replace(F.regexp_replace(m["value"], "[A-Za-z]+", "a"), "[0-9]", "9"), "", "")
    seen = [F.lit(""), F.concat(F.lit("shape "), F.left(shape, F.lit(32))),
            F.concat(F.lit("before "), F.lower(F.regexp_extract(m["before"], r"(\S*)\s*$", 1))),
            F.concat(F.lit("after "), F.lower(F.regexp_extract(m["after"], r"^\s*(\S*)", 1))),
            F.concat(F.lit("touches "), F.right(m["before"], F.lit(1)).rlike(r"[\w/=:#]").cast("string"),
                     F.left(m["after"], F.lit(1)).rlike(r"[\w/=:#]").cast("string"))]
    return F.array(*[F.pmod(F.xxhash64(F.concat(F.lit(kind), s)), F.lit(FEATURE_BUCKETS)).cast("int") for s in seen])


def _spans(found: Column, kind: str, strict: bool) -> Column:
    def span(m: Column) -> Column:
        sure = is_certain(kind, m["value"]) if strict else F.lit(False)
        form = F.when(sure, "+").otherwise("-") if strict else F.lit("0")
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                        (m["start"] + F.char_length(m["value"])).alias("end"), sure.alias("certain"),
                        _votes(kind, m, form).alias("votes"), _features(kind, m).alias("features"))
    return F.transform(found, span)


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, candidates): every document with all candidate spans, certain ones first."""
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = F.array().cast(f"array<{SPAN}>")
    value = F.col("text")
    strict = [F.when(value.contains(NEEDS[k]) if k in NEEDS else value.rlike("[0-9]"),
                     _spans(matches(value, p), k, True)) for k, p in STRICT.items()]
    loose = [F.when(value.rlike(r"[(\[]at[)\]]" if k == "email" else r"[0-9][ /.-][0-9]{3}"),
                    _spans(matches(value, p), k, False)) for k, p in LOOSE.items()]
    staged = rows.select("doc_id", F.concat(*[F.coalesce(s, none) for s in strict]).alias("strict"),
                         F.concat(*[F.coalesce(s, none) for s in loose]).alias("loose"))
    further = F.filter("loose", lambda c: ~F.exists("strict", lambda s: (s["kind"] == c["kind"]) & (s["start"] < c["end"])
                                                  & (c["start"] < s["end"])))
    return staged.select("doc_id", F.concat("strict", further).alias("candidates"))


def label_patterns(counts: dict, rounds: int = 100) -> tuple[dict, list[float]]:
    """The probability that candidates with each vote pattern are personal data, and each labeler's reliability.

    ``counts`` maps patterns such as "+-0" to numbers of candidates. A labeler that votes is right with
    its own probability, whatever the truth; two made-up votes for each side keep estimates off 0 and 1.
    """
    n = len(next(iter(counts), ""))
    right, share = [0.8] * n, 0.5
    for _ in range(rounds):
        odds = {p: math.log(share / (1 - share)) + sum(
            math.log(r / (1 - r)) * "-0+".index(v) - math.log(r / (1 - r)) for r, v in zip(right, p)) for p in counts}
        true = {p: 1 / (1 + math.exp(-max(min(x, 500), -500))) for p, x in odds.items()}
        total = sum(counts.values())
        share = (2 + sum(true[p] * c for p, c in counts.items())) / (4 + total)
        for i in range(n):
            voted = sum(c for p, c in counts.items() if p[i] != "0")
            agreed = sum(c * (true[p] if p[i] == "+" else 1 - true[p]) for p, c in counts.items() if p[i] != "0")
            # Labelers are taken to be better than chance, which settles which side is which.
            right[i] = max((8 + agreed) / (10 + voted), 0.55)
    return (true if counts else {}), right


class SpanClassifier:
    """Log-odds by feature bucket, learned from the labelers' votes over all candidates."""

    def __init__(self, found: DataFrame):
        spans = found.select(F.explode("candidates").alias("c")).select("c.kind", "c.votes", "c.features")
        # At most kinds x 27 vote patterns x feature buckets rows.
        rows = (spans.select("kind", "votes", F.posexplode("features").alias("place", "bucket"))
                .groupBy("kind", "votes", "place", "bucket").agg(F.count(F.lit(1)).alias("n")).collect())
        patterns: dict = defaultdict(lambda: defaultdict(int))
        for r in rows:
            if r.place == 0:
                patterns[r.kind][r.votes] += r.n
        self.labels, self.reliability = {}, {}
        for kind, counts in patterns.items():
            self.labels[kind], self.reliability[kind] = label_patterns(counts)
        sums = [[0.0, 0.0] for _ in range(FEATURE_BUCKETS)]
        prior = {k: [0.0, 0.0] for k in patterns}
        for r in rows:
            p = self.labels[r.kind][r.votes]
            for side, part in ((0, p), (1, 1 - p)):
                if r.place == 0:
                    prior[r.kind][side] += part * r.n
                else:
                    sums[r.bucket][side] += part * r.n
        yes, no = (sum(p[s] for p in prior.values()) for s in (0, 1))
        self.weights = [math.log((a + 1) / (yes + 2)) - math.log((b + 1) / (no + 2)) if a + b else 0.0 for a, b in sums]
        self.prior = {k: math.log((a + 1) / (b + 1)) for k, (a, b) in prior.items()}

    def probability(self, span: Column, weights: Column) -> Column:
        """How likely a candidate is personal data."""
        prior = F.lit(0.0)
        for kind, value in self.prior.items():
            prior = F.when(span["kind"] == kind, F.lit(value)).otherwise(prior)
        odds = F.aggregate(F.slice(span["features"], 2, 9), prior, lambda total, b: total + weights[b])
        return 1 / (1 + F.exp(-odds))


def find_personal_data(docs: DataFrame, least_probability: float = 0.9, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """(doc_id, spans): every document's personal data as (start, rank, end, kind, certain), in order.

    ``rank`` is the kind's place in ``KINDS``. Candidates that aren't certain need ``least_probability``.
    """
    found = written(candidates(docs, key, text), "personal-data")
    model = SpanClassifier(found)
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    weighed = found.withColumn("_weights", F.lit(model.weights))
    kept = F.filter("candidates", lambda c: c["certain"] | (model.probability(c, F.col("_weights")) >= least_probability))
    return weighed.select("doc_id", F.array_sort(F.transform(kept, lambda c: F.struct(
        c["start"].alias("start"), rank[c["kind"]].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind"),
        c["certain"].alias("certain")))).alias("spans"))
