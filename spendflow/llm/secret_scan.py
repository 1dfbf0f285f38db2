"""Secrets in text: strong patterns, and weak parts that only count together.

An assignment to a password-like name, a cloud access key or a long hexadecimal
run is reported wherever it stands.  A short password, a value that looks like
a key, an account identifier or a service address says little alone.  Such weak
parts are reported when parts that complement each other stand close together:
a secret of any strength beside an identifier or an endpoint.  The linking is an interval join of the parts on their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import numbered_rows, saved, text_of
from spendflow.llm.spans import TAGGED, blanked, located, matches, tagged, written

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
#: Weak parts: a value with letters and digits under a name that speaks of keys, or a long run of mixed characters under any
#: name or none; who logs in, and where.
KEY = (r"""(?i:key|secret|token|pass|pwd|credential)[A-Za-z0-9_-]*+["']?\x20*[:=]\x20*["']?"""
       r"(?=[A-Za-z+/_.=-]*+[0-9])(?=[0-9+/_.=-]*+[A-Za-z])[A-Za-z0-9+/_.=-]{8,}+"
       r"|(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])(?=[0-9A-Z+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}+")
IDENTIFIER = r"""(?i:user(?:name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}+"""
ENDPOINT = r"""(?i:https?|jdbc:[a-z]{2,12}|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]++"""
#: An assigned value has at least this many characters to count alone, and to count as a weak part.
STRONG_VALUE, WEAK_VALUE = 12, 4
#: Parts whose starts are at most this many characters apart share a scope.
SCOPE = 200

RANKS = {"assign": 0, "access": 1, "hex": 2, "weak_secret": 3, "weak_identifier": 4, "weak_endpoint": 5}


def value_length(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 1))


def parts_of(docs: DataFrame) -> DataFrame:
    """One narrow row per document: its strong spans and its weak parts."""
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_of().alias("text"))
    found = texts.select(
        "*", matches(F.col("text"), ASSIGN).alias("m_assign"), matches(F.col("text"), ACCESS).alias("m_access"),
        matches(F.col("text"), HEX).alias("m_hex"), matches(F.col("text"), KEY).alias("m_key"))
    placed = found.select(
        "doc_id", "row", "text",
        located(F.col("text"), F.col("m_assign"), ASSIGN).alias("assigned"),
        located(F.col("text"), F.col("m_access"), ACCESS).alias("access"),
        located(F.col("text"), F.col("m_hex"), HEX).alias("hex"),
        located(F.col("text"), F.col("m_key"), KEY).alias("keys"))
    strong = F.filter("assigned", lambda s: value_length(s["value"]) >= STRONG_VALUE)
    short = F.filter("assigned", lambda s: value_length(s["value"]).between(WEAK_VALUE, STRONG_VALUE - 1))
    has_secret = (F.size(strong) > 0) | (F.size(short) > 0) | (F.size("keys") > 0)

    def others(pattern: str) -> Column:
        # Identifiers and endpoints matter only beside a secret.
        return F.when(has_secret, located(F.col("text"), matches(F.col("text"), pattern), pattern)).otherwise(F.slice("keys", 1, 0))

    placed = placed.withColumns({"identifiers": others(IDENTIFIER), "endpoints": others(ENDPOINT)})
    # A part of an address or of another secret is no key of its own.
    taken = F.concat("assigned", "access", "endpoints")
    keys = F.filter("keys", lambda k: ~F.exists(taken, lambda t: (t["start"] < k["end"]) & (k["start"] < t["end"])))
    weak = F.concat(*[tagged(spans, kind, RANKS[kind]) for spans, kind in (
        (F.concat(short, keys), "weak_secret"), (F.col("identifiers"), "weak_identifier"), (F.col("endpoints"), "weak_endpoint"))])
    return placed.select(
        "doc_id", "row",
        F.array_sort(F.concat(tagged(strong, "assign", 0), tagged(F.col("access"), "access", 1),
                              tagged(F.col("hex"), "hex", 2))).alias("base"),
        F.size(strong).cast("long").alias("n_assign"), F.size("access").cast("long").alias("n_access"),
        F.size("hex").cast("long").alias("n_hex"), weak.alias("weak"))


def linked(parts: DataFrame) -> DataFrame:
    """Weak parts that have a complement in their scope, one row per ``row``.

    ``parts`` has one row per document with ``row``, ``base`` and ``weak``.
    Positions are cut into cells as long as a scope, so a part meets only the
    parts in its own and the two neighbouring cells.
    """
    each = (parts.where(F.size("weak") > 0)
            .select("row", F.explode(F.concat("weak", F.filter("base", lambda s: s["kind"] != "hex"))).alias("span"))
            .withColumn("cell", F.floor(F.col("span.start") / SCOPE)))
    is_secret = F.col("span.kind").isin("weak_secret", "assign")
    secrets = each.where(is_secret).select(
        "row", F.col("span").alias("secret"), F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])).alias("cell"))
    near = secrets.join(each.where(~is_secret), ["row", "cell"]).where(
        F.abs(F.col("secret.start") - F.col("span.start")) <= SCOPE)
    return (near.select("row", F.explode(F.array("secret", "span")).alias("span"))
            .where("span.kind not in ('access', 'assign')").groupBy("row").agg(F.collect_set("span").alias("linked")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    Returns ``row`` (its number in ``docs``), ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, and
    ``base`` and ``spans``: arrays of (start, rank, end, kind) by start, without
    and with the linked weak parts.  A null or empty text has no spans; a
    repeated row is reported again; other columns are ignored.
    """
    parts = saved(parts_of(docs), "secret-parts")
    both = parts.join(linked(parts), "row", "left")
    return both.select(
        "row", "doc_id", "n_assign", "n_access", "n_hex", "base",
        F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(TAGGED)))).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """``find_secrets`` with the spans written out, and a digest of the strong ones."""
    return find_secrets(docs).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with an asterisk for every character of a secret; rows, columns and lengths stay as they are.

    ``docs`` should be a stored table, whose rows come in the same order each time.
    """
    found = find_secrets(docs).where(F.size("spans") > 0)
    numbered, name = numbered_rows(docs)
    secrets = found.select(F.col("row").alias("secret row"), F.col("spans").alias("secret spans"))
    both = numbered.join(secrets, numbered[name] == secrets["secret row"], "left")
    text = F.col("text")
    return both.select(*[
        F.when(F.col("secret row").isNull(), text).otherwise(blanked(text, F.col("secret spans"))).alias("text") if c == "text" else F.col(f"`{c}`")
        for c in docs.columns])
