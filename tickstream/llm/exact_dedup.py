"""Exact duplicates against a persistent index of text digests.

The index is a table with one row per distinct text: its digest, the id of the document that
stays, and how many documents had that text.  It is bucketed and sorted by digest, so new
digests meet it in a sort-merge join that neither shuffles nor sorts the index again.  Texts
the index lacks are found by an anti-join and appended.

Defined cases: a null text counts as empty; runs of white space count as one space; of equal
texts in one load the smallest id stays, and a text that is already in the index keeps the
document that came first.  Rows with a null id are judged like the others but stay only when
no row of their text has an id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table, written
from tickstream.session import run_dir

#: Digests held by at least this share of a load are joined apart from the others.  There can
#: be no more of them than the inverse of the share, so they are safe to broadcast.
HEAVY_SHARE = 1e-4

INDEX_COLUMNS = "digest BINARY, keep_id BIGINT, copies BIGINT"


def text_digest(text) -> F.Column:
    """SHA-256 of a text with every run of white space replaced by one space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(F.encode(plain, "UTF-8"), 256))


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Declares the index kept at a path as a table and returns the table's name.

    A new path gives an empty index.  `buckets` has to be the number the index was made with;
    for a corpus of N terabytes of text, a few hundred times N keeps each bucket small.
    """
    name = "digest_index_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({INDEX_COLUMNS}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per digest: the smallest id and the number of rows, summed before the shuffle."""
    return digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")
    )


def append_new(spark: SparkSession, digests: DataFrame, index: str) -> None:
    """Appends the digests that the index lacks, one row each.

    The result of the anti-join is written before the append, so the index is never read and
    written in the same job and a failed append can be repeated.
    """
    groups = digest_groups(digests)
    known = spark.table(index).select("digest")
    fresh = written(groups.join(known.hint("merge"), "digest", "left_anti"), "fresh-digests")
    fresh.select("digest", "keep_id", "copies").write.insertInto(index)


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Adds a load of documents (doc_id, text) to the index and tells which of them stay.

    Returns one row per row of `docs`: doc_id, keep_id, group_size (rows of this load with the
    text), kept and digest.
    """
    spark = docs.sparkSession
    digests = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")),
        "digests",
    )
    append_new(spark, digests, index)

    groups = digest_groups(digests).select("digest", F.col("copies").alias("group_size"))
    stays = spark.table(index).select("digest", "keep_id")
    groups = written(groups.join(stays.hint("merge"), "digest"), "digest-groups")
    heavy_from = max(2, int(digests.count() * HEAVY_SHARE) + 1)
    heavy = groups.where(F.col("group_size") >= heavy_from)
    rest = digests.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    judged = (
        digests.join(F.broadcast(heavy), "digest")
        .unionByName(rest.join(groups.where(F.col("group_size") < heavy_from), "digest"))
    )
    return judged.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, the group's size and the digest."""
    index = open_index(spark, run_dir(spark, "digest-index"))
    return deduplicate(read_table(spark, data_dir, "documents"), index).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


#: The same result in plain SQL (DuckDB).
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
), groups AS (
    SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM digests GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM digests JOIN groups USING (text_sha256)
"""
