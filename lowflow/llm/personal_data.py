"""Find and mask personal data by weak supervision.

E-mail and IP addresses, card and phone numbers of fixed form are always taken.
Other stretches that may be private (access keys and passwords, phone numbers
written without a country code) are only candidates.  Three labelers vote on
each: its form, lists of known beginnings, and the words before it; each may
abstain.  Expectation-maximisation over how often each combination of votes
occurs estimates how reliable the labelers are, and the resulting labels train
the span classifier (naive Bayes over the span's shape) that decides.

Everything about one text is computed in its own row: two scans of the texts
and no shuffle of them. Null and empty texts have no spans. An empty table
gives an empty result; repeated rows are treated alike. Places count code
points. Columns other than the id and the text are not looked at.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds that are always taken, in the order of results, then those that only the classifier adds.
KINDS = ["email", "ip", "card", "phone", "secret"]
_NAME = "[A-Za-z0-9._%+-]"
# Possessive repeats and the look behind keep long runs of one sort of character linear; they match the same text.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Stretches that may be private.
CANDIDATES = {
    "phone": r"(?<![0-9A-Za-z+(.-])\(?0?[1-9][0-9]{1,3}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9_-]{16,}+",
}
#: Labelers: form, known beginnings, words before that speak for and against.
FORMS = {"phone": r"^\(?0|\)", "secret": r"^(?:[0-9a-f]{16,}|[A-Z0-9]{16,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]{20,})$"}
BEGINNINGS = {"phone": r"^\(?(?:0[1-9]|555|800)", "secret": r"^(?:AKIA|ASIA|AIza|ghp_|gho_|xox|sk_|pk_|eyJ)"}
FOR = r"(?i)(?:pass(?:word|wd)?|pwd|token|secret|key|auth|credential|phone|tel|call|mobile|fax)\W{0,5}$"
AGAINST = r"(?i)(?:isbn|issn|doi|version|commit|sha|md5|order|page|id|no)\W{0,5}$"


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that do not overlap: array of kind (its place in KINDS), start, end, hit.

    The texts between matches, put beside the matches, give their places.
    """
    empty = F.array().cast("array<struct<kind:int,start:int,end:int,hit:string>>")

    def placed(hits: Column) -> Column:
        def add(s: Column, x: Column) -> Column:
            start = s.at + F.length(x.gap)
            end = start + F.length(x.hit)
            return F.struct(end.alias("at"), F.concat(s.found, F.array(F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"), x.hit.alias("hit")))).alias("found"))

        pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
        return F.when(F.size(hits) > 0, F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda s: s.found)).otherwise(empty)

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def fixed_spans(text: Column) -> Column:
    """All e-mail addresses, IP addresses, card numbers and phone numbers of fixed form, by kind and place."""
    digits = lambda x: F.regexp_replace(x.hit, "[^0-9]", "")
    small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) < 4) & (F.coalesce(F.substring(F.concat(F.lit("0"), F.ltrim(part, F.lit("0"))), 1, 4).cast("int"), F.lit(0)) <= 255)
    valid = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: F.forall(F.split(x.hit, "[.]"), small),
        "card": lambda x: F.length(digits(x)).between(16, 19) & F.call_function("luhn_check", digits(x)),
        "phone": lambda x: F.length(digits(x)).between(8, 15),
    }
    return F.concat(*(F.filter(matches(text, PATTERNS[kind], kind), valid[kind]) for kind in PATTERNS))


def candidate_spans(text: Column, fixed: Column) -> Column:
    """Other stretches that may be private and touch no fixed span, each with the 24 characters before it."""
    found = F.concat(*(matches(text, pattern, kind) for kind, pattern in CANDIDATES.items()))
    free = F.filter(found, lambda x: ~F.exists(fixed, lambda y: (x.start < y.end) & (y.start < x.end)))
    before = lambda x: F.substring(text, F.greatest(x.start - 23, F.lit(1)), F.least(x.start, F.lit(24)))
    return F.transform(free, lambda x: F.struct(x.kind, x.start, x.end, x.hit, before(x).alias("before")))


def votes(x: Column) -> list[Column]:
    """The labelers' votes on a candidate: 1 private, 0 not, -1 abstains."""

    def by_kind(patterns: dict[str, str], hit: int, miss: int) -> Column:
        fits = reduce(lambda a, b: a | b, ((x["kind"] == KINDS.index(kind)) & x["hit"].rlike(p) for kind, p in patterns.items()))
        return F.when(fits, hit).otherwise(miss)

    return [by_kind(FORMS, 1, 0), by_kind(BEGINNINGS, 1, -1), F.when(x["before"].rlike(FOR), 1).when(x["before"].rlike(AGAINST), 0).otherwise(-1)]


def features(x: Column) -> list[Column]:
    """The span's shape, as short texts that begin with the feature's number."""
    hit = x["hit"]
    digits = F.length(F.regexp_replace(hit, "[^0-9]", ""))
    values = [x["kind"], F.least(F.length(hit) / 4, F.lit(12)).cast("int"), (4 * digits / F.length(hit)).cast("int"), hit.rlike("[A-Z]"), hit.rlike("[a-z]"), hit.rlike("[g-zG-Z]"), F.regexp_extract(x["before"], r"([=:\"'(]?)\s?[\"']?$", 1)]
    return [F.concat(F.lit(f"{i}:"), v.cast("string")) for i, v in enumerate(values)]


def reliabilities(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of being private for each combination of votes, by expectation-maximisation.

    Labelers err independently of each other given the truth; the start is the share of votes in favour.
    """
    said = lambda v: [x for x in v if x >= 0]
    truth = {v: (sum(said(v)) + 0.5) / (len(said(v)) + 1) for v in counts}
    for _ in range(steps):
        weight = sum(counts.values()) + 2
        prior = (sum(n * truth[v] for v, n in counts.items()) + 1) / weight
        right = []
        for i in range(len(next(iter(counts), ()))):
            rates = []
            for side in (0, 1):
                share = {v: n * (truth[v] if side else 1 - truth[v]) for v, n in counts.items() if v[i] >= 0}
                # Labelers are right in four of five cases before anything is seen.
                rates.append((sum(s for v, s in share.items() if v[i] == side) + 8) / (sum(share.values()) + 10))
            right.append(rates)
        for v in counts:
            odds = math.log(prior / (1 - prior))
            for i, x in enumerate(v):
                if x >= 0:
                    odds += math.log((right[i][1] if x else 1 - right[i][1]) / (1 - right[i][0] if x else right[i][0]))
            truth[v] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return truth


def train(docs: DataFrame) -> dict[str, float]:
    """Log-odds of each feature value, and of the prior under the name ``prior``.

    The driver gets one row for each combination of votes and feature values, of which there are a few thousand at most.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.explode(_once(fixed_spans(text), lambda fixed: candidate_spans(text, fixed))).alias("x"))
    voted = rows.select(F.array(*votes(F.col("x"))).alias("votes"), F.array(*features(F.col("x"))).alias("features"))
    seen = voted.groupBy("votes", "features").count().collect()
    counts: dict[tuple[int, ...], int] = {}
    for row in seen:
        counts[tuple(row.votes)] = counts.get(tuple(row.votes), 0) + row["count"]
    truth = reliabilities(counts)
    total, by_value = [1.0, 1.0], {}
    for row in seen:
        p = truth[tuple(row.votes)]
        for side, share in enumerate((1 - p, p)):
            total[side] += share * row["count"]
            for value in row.features:
                by_value.setdefault(value, [1.0, 1.0])[side] += share * row["count"]
    return {"prior": math.log(total[1] / total[0])} | {v: math.log(b / total[1] * total[0] / a) for v, (a, b) in sorted(by_value.items())}


def private_spans(docs: DataFrame, model: dict[str, float]) -> DataFrame:
    """``docs`` with the arrays ``fixed`` and ``added``: kind (place in KINDS), start and end of each span."""
    text = F.coalesce(F.col("text"), F.lit(""))
    odds = F.create_map(*(F.lit(x) for pair in model.items() for x in pair))
    score = lambda x: reduce(lambda a, b: a + b, (F.coalesce(odds[v], F.lit(0.0)) for v in features(x)), F.lit(model["prior"]))
    place = lambda spans: F.transform(spans, lambda x: F.struct(x.kind, x.start, x.end))
    both = _once(fixed_spans(text), lambda fixed: F.struct(place(fixed).alias("fixed"), place(F.filter(candidate_spans(text, fixed), lambda x: score(x) > 0)).alias("added")))
    return docs.withColumn("_spans", both).withColumn("fixed", F.col("_spans.fixed")).withColumn("added", F.col("_spans.added")).drop("_spans")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind and place, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x.kind), x.start.cast("string"), x.end.cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data of every text: doc_id, n_email, n_ip, n_card, n_phone (of fixed form), base_sha256 of those spans, spans (all)."""
    found = private_spans(docs.select("doc_id", "text"), train(docs))
    kinds = F.transform("fixed", lambda x: x.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("fixed")).cast("binary"), 256).alias("base_sha256"), span_text(F.concat("fixed", "added")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in its text replaced by its kind in angle brackets. Null texts and all other columns stay."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    order = F.array_sort(F.transform(F.concat("fixed", "added"), lambda x: F.struct(x.start, x.end, x.kind)))

    def add(s: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), s.at + 1, x.start - s.at)
        inside = x.start < s.at
        return F.struct(F.greatest(s.at, x.end).alias("at"), F.when(inside, s.out).otherwise(F.concat(s.out, gap, F.get(names, x.kind))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(order, start, add, lambda s: F.concat(s.out, F.substring(F.col("text"), s.at + 1, F.length("text"))))
    found = private_spans(docs.select(F.struct("*").alias("row"), "text"), train(docs))
    text = F.when(F.size("fixed") + F.size("added") > 0, masked).otherwise(F.col("text"))
    return found.select("row", text.alias("text")).select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
