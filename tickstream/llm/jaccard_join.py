"""Near-duplicate classes: an exact Jaccard join of word shingles, by token-combination prefixes.

Two sets of shingles that are similar enough differ in few shingles.  So if all shingles are
put in one order and each set keeps a prefix that is longer than the differences allowed, two
similar sets share a shingle in their prefixes.  The order puts rare shingles first.  Frequent
ones are in classes of which a prefix needs one shingle more, and in return similar sets share
a *pair* of a class, which dissimilar sets seldom do.  Rare shingles are indexed singly.
Candidates found by equal index entries are verified on the whole sets.

How the work stays small:

* Equal sets count as one set, told apart by a 64-bit fingerprint and their size.
* A set shows only a low range of hash values, as far as its prefix can reach, and shingles
  that no other set shows are dropped before anything is compared.
* Within an index entry all sets are compared with one of them alone, the leader, whose
  shingles are the most common.  So a large group of copies costs a number of comparisons in
  proportion to its size.
* Two sets that are similar without both being similar to their leader must differ from the
  leader in the same shingles.  So further candidates are found by what differs from the
  leader, again rarest first, and copies edited in different places are never paired.

Defined cases: null texts and texts without words have no shingles and are linked with
nothing; rows with equal ids or texts are separate documents of one class.
"""

from __future__ import annotations

from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.components import connected_components
from tickstream.llm.tables import read_table, written
from tickstream.llm.words import mix, shingle_hashes, slices, word_hashes

#: Sets that show a shingle from which on it counts as frequent.
FREQUENT = 8
#: Ids up to which a list of documents is broadcast (8 bytes each) instead of shuffled.
BROADCAST_IDS = 2_000_000


def missing(size: int, percent: int) -> int:
    """Shingles of a set that a similar set may lack."""
    return size - -(-percent * size // 100)


def levels(size: int, percent: int) -> range:
    """Size levels under which a set is indexed: its own, and the next if a partner can be there."""
    return range(int(log2(size)), int(log2(size * 100 // percent)) + 1)


def classes(level: int) -> int:
    """Classes of frequent shingles at a size level: about one for every 40 shingles of a set."""
    return max(1, 2 ** level // 32)


def ranges(percent: int) -> list[int]:
    """Upper ends of the ranges of hash values: the first holds about twice a prefix."""
    share = min(1.0, 2 * (1 - percent / 100))
    ends = []
    while share < 1:
        ends.append(int(share * 2.0 ** 64))
        share *= 2
    return [*ends, 2 ** 64 - 1]


def shingle_sets(texts: pa.Array, words: int):
    """Sorted distinct shingle hashes of each text."""
    hashes, starts = shingle_hashes(*word_hashes(texts), words)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        yield np.unique(hashes[a:b])


def fingerprint(shingles: np.ndarray) -> int:
    """A set's 64-bit fingerprint, as a signed number."""
    return int(np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64).astype(np.int64))


def per_text(docs: DataFrame, words: int, row, schema: pa.Schema, ddl: str) -> DataFrame:
    """Applies row(doc_id, set) to the shingle set of every document (doc_id, text)."""

    def applied(batches):
        for batch in batches:
            for low, high in slices(batch.column(1)):
                ids = batch.column(0).slice(low, high - low).to_pylist()
                sets = shingle_sets(batch.column(1).slice(low, high - low), words)
                rows = [made for pair in zip(ids, sets) if (made := row(*pair)) is not None]
                columns = list(zip(*rows)) or [[]] * len(schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(applied, ddl)


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document: doc_id, fingerprint, size, and how many shingles it shows per range."""
    ends = np.array(ranges(percent), dtype=np.uint64)

    def row(doc_id, shingles):
        size = len(shingles)
        counts = np.diff(np.searchsorted(shingles, ends, side="right"), prepend=0)
        return doc_id, fingerprint(shingles), size, counts[:shown_ranges(counts, size, percent)].tolist()

    schema = pa.schema([("doc_id", pa.int64()), ("set_id", pa.int64()), ("size", pa.int64()), ("shown", pa.list_(pa.int64()))])
    return per_text(docs, words, row, schema, "doc_id long, set_id long, size long, shown array<long>")


def shown_ranges(counts: np.ndarray, size: int, percent: int) -> int:
    """How many ranges a set has to show so that its prefix surely ends within them."""
    if size < 2:
        return 0
    needed = missing(size, percent) + 1 + classes(levels(size, percent)[-1])
    return min(int(np.searchsorted(np.cumsum(counts), needed)) + 1, len(counts))


def shown_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The shingles that each document shows: set_id, shingle."""
    ends = np.array(ranges(percent), dtype=np.uint64)

    def row(_, shingles):
        counts = np.diff(np.searchsorted(shingles, ends, side="right"), prepend=0)
        shown = counts[:shown_ranges(counts, len(shingles), percent)].sum()
        return (fingerprint(shingles), shingles[:shown].view(np.int64)) if shown else None

    schema = pa.schema([("set_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    rows = per_text(docs, words, row, schema, "set_id long, shingles array<long>")
    return rows.select("set_id", F.explode("shingles").alias("shingle"))


def index_entries(size: int, shown: list[int], shared: list[tuple[int, int]], percent: int) -> set[int]:
    """Entries under which a set is indexed.

    `shared` has (count, shingle) of the shown shingles that other sets show too.  The order is
    by range, count and hash; shingles of one set alone come first in their range.
    """
    needed = missing(size, percent) + 1
    ends = ranges(percent)
    by_range = [[] for _ in shown]
    for count, shingle in shared:
        value = shingle % 2 ** 64
        by_range[next(i for i, end in enumerate(ends) if value <= end)].append((count, value))
    entries = set()
    for level in levels(size, percent):
        members: dict[int, list[int]] = {}
        reached = 0
        for total, part in zip(shown, by_range):
            reached += total - len(part)
            for count, value in sorted(part):
                if reached >= needed:
                    break
                if count < FREQUENT:
                    entries.add((value * 0xC2B2AE3D27D4EB4F + level) % 2 ** 64)
                    reached += 1
                    continue
                group = members.setdefault(value // 64 % classes(level), [])
                for other in group:
                    entries.add((other * 0x9E3779B97F4A7C15 + value * 0xC2B2AE3D27D4EB4F + level) % 2 ** 64)
                reached += bool(group)
                group.append(value)
    return entries


def indexed(shared: DataFrame, percent: int) -> DataFrame:
    """Index entries of all sets: entry, set_id and common (how common its shown shingles are)."""

    def entries(frames):
        for frame in frames:
            found = [
                index_entries(size, shown.tolist(), [(x["count"], x["shingle"]) for x in shingles], percent)
                for size, shown, shingles in zip(frame["size"], frame["shown"], frame["shingles"])
            ]
            times = [len(x) for x in found]
            common = frame["shingles"].map(lambda shingles: sum(x["count"] for x in shingles))
            yield pd.DataFrame({
                "entry": np.array([y for x in found for y in sorted(x)], dtype=np.uint64).view(np.int64),
                "set_id": np.repeat(frame["set_id"].to_numpy(), times),
                "common": np.repeat(common.to_numpy(), times),
            })

    return shared.select("set_id", "size", "shown", "shingles").mapInPandas(
        entries, "entry long, set_id long, common long"
    )


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the shingles of both sets of each pair (a, b)."""
    return pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b"
    )


def most_different(sizes, percent: int):
    """Shingles in which two similar sets of these sizes together may differ (floored)."""
    return sizes * (100 - percent) // (100 + percent)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compares sets a with leaders b.

    Returns a, b, size, linked, and the shingles that only one of the two has; those missing in
    a are complemented, to tell them from shingles that a adds.
    """

    def compare(frames):
        for frame in frames:
            rows = []
            for left, right in zip(frame["left"], frame["right"]):
                x, y = np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)
                extra, lacking = np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)
                differing = np.concatenate([extra, ~lacking])
                rows.append((len(x), len(differing) <= most_different(len(x) + len(y), percent), len(y), differing))
            columns = ["size", "linked", "leader_size", "differing"]
            yield pd.concat([frame[["a", "b"]], pd.DataFrame(rows, columns=columns, index=frame.index)], axis=1)

    return with_sets(pairs, sets).select("a", "b", "left", "right").mapInPandas(
        compare, "a long, b long, size long, linked boolean, leader_size long, differing array<long>"
    )


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of sets whose similarity reaches the percentage."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def check(x, y):
            common = len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True))
            return 100 * common >= percent * ((len(x) + len(y)) // 8 - common)

        return pd.Series([check(x, y) for x, y in zip(left, right)], dtype=bool)

    return with_sets(pairs, sets).where(similar("left", "right")).select("a", "b")


def differences(against: DataFrame) -> DataFrame:
    """Shingles in which sets differ from their leader and that other sets have among theirs.

    Per set and leader: total (differences in all), lone (those of no other set), and for each
    shared one its place in the order of rarity among the leader's sets.
    """
    rows = against.select(
        "a", "b", "size", "leader_size", "linked", F.size("differing").alias("total"), F.explode("differing").alias("shingle")
    )
    shared = (
        rows.groupBy("b", "shingle")
        .agg(F.count(F.lit(1)).alias("count"), F.min("linked").alias("all_linked"))
        .where("count > 1")
    )
    own = Window.partitionBy("b", "a")
    return (
        rows.join(shared, ["b", "shingle"])
        .withColumn("place", F.row_number().over(own.orderBy("count", "shingle")))
        .withColumn("lone", F.col("total") - F.count(F.lit(1)).over(own))
        .where("not all_linked")
        .drop("count", "all_linked")
    )


def candidates(shown: DataFrame, partners: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of unconnected sets that may be similar although not both are similar to their leader.

    Let x and y differ from the leader in Dx and Dy shingles.  They differ from each other in
    Dx + Dy - 2 * common, so similar ones leave at most (Dx - Dy + allowed) / 2 of x's
    differences unmatched.  As y, the partner, is not similar to the leader, Dy is large, and
    that is about half of Dx at most.  One more of x's differences, whichever they are,
    therefore holds one that y has too; the rarest are taken.  The first that both have, in
    order of rarity, leaves all before it unmatched on either side, which rules out most pairs.
    """
    roots = roots.withColumnRenamed("node", "a")
    placed = lambda df: df.join(roots, "a", "left").withColumn("root", F.coalesce("root", "a"))
    most = (F.col("total") + F.greatest(F.lit(0), F.col("size") - F.col("leader_size"))) / 2
    x = placed(shown.where(F.col("place") + F.col("lone") <= F.floor(most) + 1)).alias("x")
    y = placed(partners).alias("y")
    allowed = most_different_column(F.col("x.size") + F.col("y.size"), percent)
    gap = F.col("x.total") - F.col("y.total")
    return (
        x.join(
            y,
            (F.col("x.b") == F.col("y.b"))
            & (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.root") != F.col("y.root"))
            & (2 * (F.col("x.lone") + F.col("x.place") - 1) <= gap + allowed)
            & (2 * (F.col("y.lone") + F.col("y.place") - 1) <= allowed - gap),
        )
        .select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b"))
        .distinct()
    )


def most_different_column(sizes: F.Column, percent: int) -> F.Column:
    """`most_different` of a column."""
    return F.floor(sizes * (100 - percent) / (100 + percent) + 1e-9)


def set_links(docs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Connected components of distinct sets: node, root."""
    shown = shown_shingles(docs, words, percent)
    counts = (
        shown.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("count"), F.min("set_id").alias("low"), F.max("set_id").alias("high"))
        .where("low <> high")
        .select("shingle", "count")
    )
    shared = (
        shown.join(counts, "shingle")
        .groupBy("set_id")
        .agg(F.collect_set(F.struct("count", "shingle")).alias("shingles"))
    )
    sets = documents.where("size > 1").groupBy("set_id", "size").agg(
        F.min("doc_id").alias("doc_id"), F.first("shown").alias("shown")
    )
    entries = written(indexed(shared.join(sets, "set_id"), percent), "index-entries")

    # One comparison per set and entry: with the entry's leader.
    leaders = (
        entries.groupBy("entry")
        .agg(F.min(F.struct(-F.col("common"), "set_id")).alias("leader"), F.min("set_id").alias("low"), F.max("set_id").alias("high"))
        .where("low <> high")
        .select("entry", F.col("leader.set_id").alias("b"))
    )
    pairs = entries.join(leaders, "entry").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()
    pairs = written(pairs, "sets-and-leaders")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "doc_id"), "set_id").select("doc_id")
    wanted = written(wanted, "compared-documents")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    schema = pa.schema([("set_id", pa.int64()), ("shingles", pa.binary())])
    whole = written(
        per_text(
            docs.join(wanted, "doc_id", "left_semi"),
            words,
            lambda _, shingles: (fingerprint(shingles), shingles.tobytes()),
            schema,
            "set_id long, shingles binary",
        ).dropDuplicates(["set_id"]),
        "compared-sets",
    )
    against = written(compared(pairs, whole, percent), "compared-with-leaders")
    links = against.where("linked").select("a", "b")
    roots = connected_components(links)

    # Each differing shingle again has a leader of its own, the set closest to the first one.
    # What is not connected by then is compared in pairs.
    shown = written(differences(against), "differences")
    partners = shown.where("not linked")
    closest = (
        partners.groupBy("b", "shingle")
        .agg(F.min(F.struct("total", "a", "size", "place", "lone")).alias("set"))
        .select("b", "shingle", "set.*")
    )
    for some in (closest, partners):
        more = written(verified(candidates(shown, some, roots, percent), whole, percent), "more-links")
        if not more.isEmpty():
            links = links.unionByName(more)
            roots = connected_components(links)
    return roots


def duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents (doc_id, text) connected by links of near-duplicates.

    Two documents link when their sets of distinct `words`-word shingles have a Jaccard
    similarity of at least `percent` per cent.  Returns one row per document: doc_id,
    n_shingles, and component_id, the smallest doc_id that links lead to.
    """
    documents = written(document_sets(docs, words, percent), "document-sets")
    roots = set_links(docs, documents, words, percent)
    placed = documents.where("size > 0").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.select("doc_id", "size", F.coalesce("root", "set_id").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classed = placed.join(smallest, "root").select("doc_id", "size", "component_id")
    alone = documents.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return classed.unionByName(alone).select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of all documents by three-word shingles and a similarity of 90 per cent."""
    return duplicate_classes(read_table(spark, data_dir, "documents"), words=3, percent=90)
