"""Personal data in text: strict patterns, and weaker candidates judged by a trained classifier.

E-mail addresses, IPv4 addresses, card numbers and international phone numbers
that keep their format are always reported.  Names, local phone numbers,
identity numbers and near misses of the strict formats are candidates.  Three
labellers vote on each candidate: its form, a gazetteer and the words in front
of it.  Expectation-maximisation over the vote counts of the whole corpus
estimates how far each labeller can be trusted, and the resulting labels train
a logistic classifier that decides which candidates are reported too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import saved, text_of
from spendflow.llm.spans import TAGGED, located, matches, written
from spendflow.llm.weak_labels import fit_logistic, fit_votes

# Possessive repeats and the look-behinds change no match; they keep very long runs of characters linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: An address part of at most 255, leading zeros allowed.
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Common first names and forms of address in English, French, German and Spanish.
FIRST_NAMES = ("Anna", "Carlos", "Carmen", "Claire", "David", "Elena", "Emma", "Hans", "James", "Jean", "John", "José",
               "Juan", "Julia", "Klaus", "Laura", "Linda", "Lucas", "Maria", "Marie", "Mary", "Michael", "Paul", "Peter",
               "Pierre", "Robert", "Sarah", "Sophie", "Thomas", "William")
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Mme", "Monsieur", "Madame", "Señor", "Señora")
NAME = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{'|'.join(TITLES + FIRST_NAMES)})\.?\x20\p{{Lu}}\p{{Ll}}++(?:\x20\p{{Lu}}\p{{Ll}}++)?+"
ID_NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+.-])\(?0?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])"
#: Words that announce personal data, looked for in front of a candidate.
CONTEXT = r"(?i)\b(?:name|contact|call|phone|tel|mobile|fax|e-?mail|mail|card|visa|ssn|passport|signed|nom|nombre|telefon|carte|tarjeta|ip)\b"
COMMON_DOMAINS = r"@(?i:gmail|yahoo|hotmail|outlook|icloud|gmx|orange|web)\."

KINDS = ("email", "ip", "card", "phone", "name", "id_number", "local_phone")
PATTERNS = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE, NAME, ID_NUMBER, LOCAL_PHONE), strict=True))
VOTES = ("form", "gazetteer", "context")
CANDIDATE = "array<struct<rank:int,start:int,end:int,kind:string,strict:boolean,form:int,gazetteer:int,context:int>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def strict(kind: str, value: Column) -> Column:
    """Whether a match of ``kind`` keeps the whole format."""
    n = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z"),
        "card": n.between(13, 19) & F.call_function("luhn_check", digits(value)),
        "phone": n.between(9, 15),
    }.get(kind, F.lit(False))


def plausible(kind: str, value: Column) -> Column:
    """Near misses worth a vote: a card number with a wrong check digit, but not every number."""
    return F.length(digits(value)).between(15, 16) if kind == "card" else F.lit(True)


def form_vote(kind: str, value: Column) -> Column:
    if kind == "name":
        return F.when(value.rlike(r"\x20\S+\x20"), 1).otherwise(0)
    if kind in ("id_number", "local_phone"):
        return F.when(value.rlike(r"^(?:000|666|9|\(?0?0)"), -1).otherwise(0)
    return F.when(strict(kind, value), 1).otherwise(-1)


def gazetteer_vote(kind: str, value: Column) -> Column:
    if kind == "name":
        return F.when(value.rlike(rf"(?<!\p{{L}})(?:{'|'.join(FIRST_NAMES)})(?!\p{{L}})"), 1).otherwise(-1)
    return F.when(value.rlike(COMMON_DOMAINS), 1).otherwise(0) if kind == "email" else F.lit(0)


def candidates(kind: str) -> Column:
    """Located matches of one kind with the labellers' votes."""
    def voted(s: Column) -> Column:
        value = s["value"]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), strict(kind, value).alias("strict"), form_vote(kind, value).alias("form"),
            gazetteer_vote(kind, value).alias("gazetteer"),
            F.when(s["before"].rlike(CONTEXT), 1).otherwise(-1).alias("context"))

    spans = F.filter(located(F.col("text"), F.col(kind), PATTERNS[kind]),
                     lambda s: strict(kind, s["value"]) | plausible(kind, s["value"]))
    return F.when(F.size(kind) > 0, F.transform(spans, voted)).otherwise(F.array()).cast(CANDIDATE)


def train(spans: DataFrame) -> dict[tuple[str, int, int, int], float]:
    """The classifier's probability for each kind and combination of votes that occurs in ``spans``.

    Spark counts the combinations over all candidates; there are at most 27 for
    each of the seven kinds, whatever the size of the corpus.
    """
    rows = spans.groupBy("kind", *VOTES).count().orderBy("kind", *VOTES).collect()
    if not rows:
        return {}
    votes = np.array([[r[v] for v in VOTES] for r in rows])
    counts = np.array([r["count"] for r in rows], dtype=float)
    target = fit_votes(votes, counts).posterior(votes)
    kinds = np.array([[r["kind"] == k for k in KINDS] for r in rows], dtype=float)
    features = np.hstack([np.ones((len(rows), 1)), votes, kinds])
    chance = 1 / (1 + np.exp(-features @ fit_logistic(features, target, counts)))
    return {(r["kind"], *(r[v] for v in VOTES)): float(p) for r, p in zip(rows, chance, strict=True)}


def find_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Personal data of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    Returns ``doc_id``, ``base`` (strict spans by kind, then start) and
    ``added`` (candidates to which the classifier gives ``threshold`` or more
    and that touch no strict span), arrays of (start, rank, end, kind).  A null
    or empty text has no spans; other columns are ignored.
    """
    texts = docs.select("doc_id", text_of().alias("text"))
    found = texts.select("*", *[
        F.when(F.contains("text", F.lit("@")), matches(F.col("text"), p)).otherwise(F.array().cast("array<string>")).alias(k)
        if k == "email" else matches(F.col("text"), p).alias(k) for k, p in PATTERNS.items()])
    spans = saved(found.select("doc_id", F.concat(*[candidates(k) for k in KINDS]).alias("spans")), "personal-spans")
    chance = train(spans.select(F.inline("spans")))
    likely = [":".join(map(str, key)) for key, p in chance.items() if p >= threshold]

    def accepted(s: Column) -> Column:
        votes = F.concat_ws(":", s["kind"], *[s[v] for v in VOTES])
        return ~s["strict"] & (votes.isin(likely) if likely else F.lit(False))

    def plain(s: Column) -> Column:
        return F.struct(*[s[name].alias(name) for name in ("start", "rank", "end", "kind")])

    base = F.transform(F.filter("spans", lambda s: s["strict"]), plain).cast(TAGGED)
    more = F.transform(F.filter("spans", accepted), plain).cast(TAGGED)
    both = spans.select("doc_id", base.alias("base"), more.alias("more"))
    apart = F.filter("more", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return both.select("doc_id", "base", apart.alias("added"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """``find_personal_data`` with counts, a digest of the strict spans, and all spans written out by kind and start."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(docs)
    counts = [count(k) for k in KINDS[:4]]
    by_kind = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        *[s[name].alias(name) for name in ("rank", "start", "end", "kind")])))
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(by_kind).alias("spans"))
