"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the bag of its runs of five words: a run that occurs three times
weighs three.  Each bag gets a signature whose entries agree for two documents
with a chance equal to their weighted Jaccard similarity.  The signature follows
the BagMinHash idea: every shingle owns Poisson processes, one for each doubling
of its weight, whose points carry a time, a register and a height within that
part of the weight.  A register keeps the earliest point that lies under the
shingle's weight, and generation ends once no later point can matter.

Documents that agree in a band of registers are candidates.  Candidates are
compared by their whole bags, and the links that hold make up the classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm.common import chunks, only_rows, saved, text_of
from spendflow.llm.components import classes

#: Words in a shingle, and the similarity from which documents are near duplicates.
SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Bands of registers.  At a similarity of 0.8 two documents share no band once in 15,000 times.
BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Members of a bucket in one part, two of which are compared at once, and the matrix values that this takes at a time.
PART_MEMBERS, CELL_VALUES = 256, 4_000_000
#: An odd multiplier and its inverse modulo 2**64, for hashes of byte runs from running sums.
STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, shingle hash and count of every distinct shingle, by document and hash.

    Words are what stands between ASCII white space.  A text of one to four
    words is a single shingle; one without words has none.
    """
    raw = np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass") + b"\n", dtype=np.uint8)
    sizes = np.array([len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts])
    solid = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(np.diff(solid, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(raw.astype(np.uint64) + np.uint64(1)) * powers(STEP, len(raw)), dtype=np.uint64)])
    words = mixed((sums[ends] - sums[starts]) * powers(UNSTEP, len(raw))[starts] + (ends - starts).astype(np.uint64))
    doc = np.searchsorted(np.cumsum(sizes), starts, side="right")
    n = np.bincount(doc, minlength=len(texts))
    place = np.arange(len(words)) - np.repeat(np.cumsum(n) - n, n)
    first = place <= np.maximum(n - SHINGLE_WORDS, 0)[doc]
    shingle = np.zeros(len(words), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = place + i < n[doc]
        at = np.minimum(np.arange(len(words)) + i, len(words) - 1)
        shingle = mixed(shingle * np.uint64(3) + np.where(inside, words[at], np.uint64(i)))
    doc, shingle = doc[first], shingle[first]
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])]))
    return doc[new], shingle[new], np.diff(np.append(new, len(doc)))


def signatures(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, documents: int) -> np.ndarray:
    """The registers of every document: a hash of the earliest point that fell to each."""
    best = np.full(documents * REGISTERS, np.inf)
    owner = np.zeros(documents * REGISTERS, dtype=np.uint64)
    # Process k > 0 covers weights over 2**(k-1) up to 2**k; process 0 covers weights up to 1.
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(doc)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, np.exp2(level - 1.0), 0.0)
    rate = np.where(level > 0, low, 1.0)
    doc, weight = doc[at], count[at].astype(float)
    seed = mixed(shingle[at] + level.astype(np.uint64) * np.uint64(STEP))
    time, step = np.zeros(len(at)), 0
    while len(seed):
        step += 1
        draw = mixed(seed + np.uint64(step * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        again = mixed(draw + np.uint64(STEP))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / rate
        register = doc * REGISTERS + (again >> np.uint64(40)).astype(np.int64) % REGISTERS
        height = low + rate * (again & np.uint64((1 << 40) - 1)).astype(float) * 2.0 ** -40
        hit = (height < weight) & (time < best[register])
        order = np.flatnonzero(hit)[np.argsort(-time[hit], kind="stable")]
        owner[register[order]] = draw[order]  # the earliest is written last
        best[register[order]] = time[order]
        if step % 4 == 1 or len(seed) > 4096:
            latest = best.reshape(documents, REGISTERS).max(axis=1)
        live = time < latest[doc]
        seed, time, doc, low, rate, weight = (x[live] for x in (seed, time, doc, low, rate, weight))
    return owner.reshape(documents, REGISTERS)


def band_values(texts: list[str]) -> list[np.ndarray | None]:
    """A hash for each band of every text's signature; nothing for a text without words."""
    doc, shingle, count = bags(texts)
    registers = signatures(doc, shingle, count, len(texts)).reshape(len(texts), BANDS, BAND_REGISTERS)
    value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS)).copy()
    for i in range(BAND_REGISTERS):
        value = mixed(value * np.uint64(3) + registers[:, :, i])
    some = np.bincount(doc, minlength=len(texts)) > 0
    return [v if ok else None for v, ok in zip(value.view(np.int64), some, strict=True)]


def whole_bags(texts: list[str]) -> list[bytes]:
    """Every text's bag as sorted 32-bit hashes, in which the n-th copy of a shingle is an element of its own."""
    doc, shingle, count = bags(texts)
    at = np.repeat(np.arange(len(doc)), count)
    copy = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    element = (mixed(shingle[at] + copy.astype(np.uint64) * np.uint64(STEP)) >> np.uint64(32)).astype("<u4")
    ends = np.cumsum(np.bincount(doc[at], minlength=len(texts)))
    return [np.sort(e).tobytes() for e in np.split(element, ends[:-1])]


@F.pandas_udf(T.ArrayType(T.LongType()))
def bands_of(texts: pd.Series) -> pd.Series:
    values = texts.tolist()
    return pd.Series([v for a, b in chunks(values) for v in band_values(values[a:b])], dtype=object)


@F.pandas_udf(T.BinaryType())
def bag_of(texts: pd.Series) -> pd.Series:
    values = texts.tolist()
    return pd.Series([v for a, b in chunks(values) for v in whole_bags(values[a:b])], dtype=object)


@F.pandas_udf(T.DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Shared elements of two bags by all their elements."""
    def one(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        both = np.sort(np.concatenate([x, y]), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        return shared / max(len(both) - shared, 1)

    return pd.Series([one(a, b) for a, b in zip(left, right, strict=True)], dtype=float)


def signed(docs: DataFrame) -> DataFrame:
    """A narrow row per document: ``row`` number, ``doc_id``, ``node`` (a hash of the text) and ``bands``."""
    text = text_of()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64(text).alias("node"),
                       bands_of(text).alias("bands"))


def led(members: DataFrame) -> DataFrame:
    """Members (``bucket``, ``node``) of buckets with several nodes, each with the ``leader`` of its bucket.

    Comparing members with one leader keeps the pairs in proportion to the
    members.  Half of the buckets are led by their smallest node and half by
    their largest, so two documents seldom depend on the same go-between.
    """
    ends = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    leader = F.when(F.col("bucket") % 2 == 0, F.col("low")).otherwise(F.col("high"))
    return members.join(ends, "bucket").select("bucket", "node", leader.alias("leader"))


def alike(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole bags are at least so similar."""
    left, right = (bags.select(F.col("node").alias(k), F.col("bag").alias(f"bag_{k}")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").where(similarity("bag_a", "bag_b") >= least).select("a", "b")


def joins(bags: list[bytes], names: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of similar ``bags`` that join all classes (``names``) which any similar pair joins.

    Every pair is tested: shared elements are counted for all pairs at once, as a
    product of 0/1 matrices over the elements that more than one bag has.
    """
    sizes = np.array([len(b) // 4 for b in bags])
    owner = np.repeat(np.arange(len(bags)), sizes)
    _, element, times = np.unique(np.frombuffer(b"".join(bags), "<u4"), return_inverse=True, return_counts=True)
    common = times > 1
    inside = common[element]
    owner, element = owner[inside], (np.cumsum(common) - 1)[element[inside]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((len(bags), len(bags)))
    width = max(CELL_VALUES // len(bags), 1)
    for start in range(0, int(common.sum()), width):
        at = slice(*np.searchsorted(element, (start, start + width)))
        has = np.zeros((len(bags), int(element[at][-1]) - start + 1), dtype=np.float32)
        has[owner[at], element[at] - start] = 1
        shared += has @ has.T
    close = shared / np.maximum(sizes[:, None] + sizes - shared, 1) >= least
    names, found = names.copy(), []
    for i, j in np.argwhere(np.triu(close & (names[:, None] != names))):
        if names[i] != names[j]:
            found.append((i, j))
            names[names == names[j]] = names[i]
    return found


def unsettled(members: DataFrame, named: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold several classes, with their ``class`` and the ``size`` of the bucket.

    ``members`` has a row for each node with the list of its ``buckets``, ``named``
    the classes of nodes with links.  Buckets of two are left out: their only pair has been compared.
    """
    nodes = saved(members.join(named, "node", "left").select("node", "buckets", F.coalesce("class", "node").alias("class")), "classed")
    placed = nodes.select("node", "class", F.explode("buckets").alias("bucket"))
    mixed = (placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
             .where("size > 2 and low < high").select("bucket", "size"))
    return saved(placed.join(mixed, "bucket"), "unsettled")


def crossing(members: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Links between the classes of each bucket of ``members``, from all its pairs.

    A large bucket is dealt into parts, and every two parts meet in a cell of
    their own, so no task holds more than two parts.
    """
    parts = F.ceil(F.col("size") / PART_MEMBERS)
    dealt = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    cells = (dealt.select("bucket", "node", "class", "parts", "part", other.alias("other")).where("parts = 1 or part <> other")
             .select("bucket", "node", "class", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def one(cell: pd.DataFrame) -> pd.DataFrame:
        node = cell["node"].to_numpy()
        at = np.array(joins(cell["bag"].tolist(), cell["class"].to_numpy(), least), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": node[at[:, 0]], "b": node[at[:, 1]]})

    return cells.join(bags, "node").groupBy("bucket", "low", "high").applyInPandas(one, "a long, b long")


def joined_classes(named: DataFrame, links: DataFrame) -> DataFrame:
    """The classes ``named`` after more ``links`` have joined some of them."""
    if links.isEmpty():
        return named
    of = {k: named.select(F.col("node").alias(k), F.col("class").alias(f"class_{k}")) for k in "ab"}
    ends = links.join(of["a"], "a", "left").join(of["b"], "b", "left").select(
        *[F.coalesce(f"class_{k}", k).alias(k) for k in "ab"]).where("a <> b")
    merged = classes(ends).select(F.col("node").alias("old"), F.col("class").alias("new"))
    # A node without links so far is a class of its own.
    nodes = named.union(merged.select("old", "old")).distinct()
    return saved(nodes.join(merged, nodes["class"] == merged["old"], "left").select("node", F.coalesce("new", "class").alias("class")), "classes")


def linked_classes(docs: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """The ``class`` of every ``node`` with links, where every two similar candidates share one.

    First every member of a bucket is compared with the leader.  Where a bucket
    still holds several classes, its members are compared with the one that has
    the most links, such as the original of many edited copies.  In the buckets
    that remain mixed after that, all pairs are compared.
    """
    members = saved(led(rows.select("node", F.explode("bands").alias("bucket"))).distinct(), "bucket-members")
    pairs = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    first = rows.groupBy("node").agg(F.min("row").alias("row")).join(members.select("node").distinct(), "node")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), text_of().alias("text"))
    bags = saved(texts.join(first, "row").select("node", bag_of("text").alias("bag")), "bags")
    found = saved(alike(pairs, bags, least), "links")

    placed = saved(members.groupBy("node").agg(F.collect_list("bucket").alias("buckets")), "node-buckets")
    named = classes(found)
    mixed = unsettled(placed, named)
    ties = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("ties"))
    hubs = (mixed.join(ties, "node").groupBy("bucket").agg(F.max(F.struct("ties", "node", "class")).alias("hub"))
            .select("bucket", F.col("hub.node").alias("a"), F.col("hub.class").alias("hub_class")))
    more = (mixed.join(hubs, "bucket").where(F.col("class") != F.col("hub_class")).select("a", F.col("node").alias("b")).distinct()
            .join(pairs, ["a", "b"], "left_anti"))
    named = joined_classes(named, saved(alike(more, bags, least), "links"))
    rest = unsettled(placed, named)
    return joined_classes(named, saved(crossing(rest, bags, least), "links"))


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    Returns ``doc_id``, ``class_id`` (the smallest id in the class), ``kept``
    (true for one row of each class) and ``row`` (the row's number in ``docs``).
    Classes join documents over chains of links with a weighted similarity of
    ``least`` or more; equal texts always share one.  A text without words
    (null, empty or white space) resembles nothing and is kept.
    """
    rows = saved(signed(docs), "signatures")
    named = linked_classes(docs, rows, least)
    worded = rows.where("bands is not null")
    nodes = worded.groupBy("node").agg(F.min("doc_id").alias("first")).join(named, "node", "left")
    nodes = nodes.withColumn("class", F.coalesce("class", "node"))
    ids = nodes.groupBy("class").agg(F.min("first").alias("class_id"))
    of_node = nodes.join(ids, "class").select("node", "class", "class_id")
    placed = saved(worded.select("row", "doc_id", "node").join(of_node, "node"), "class-members")
    # Repeated rows may share the smallest id; the first of them stays.
    stay = placed.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class").agg(F.min("row").alias("stay"))
    grouped = placed.join(stay, "class").select("doc_id", "class_id", (F.col("row") == F.col("stay")).alias("kept"), "row")
    return grouped.union(rows.where("bands is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True), "row"))


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with one document left of each class, all columns as they are.

    ``docs`` should be a stored table, whose rows come in the same order each time.
    """
    return only_rows(docs, near_duplicates(docs, least).where("kept").select("row"))
