"""Training corpus from raw documents: each stage works on all that the one before it kept.

    language        documents without a language go; missing language labels are filled in
    exact copies    of equal texts, the document with the smallest id stays
    near copies     of near-duplicate documents, the one with the smallest id stays
    secrets         credentials within texts are replaced by a mark
    packing         texts are tokenised and packed into sequences of 1024 tokens

`run(spark, data_dir)` applies the stages to the table `documents`.  Every stage but the last
returns the columns of its input.  Its result is written to the shared folder that
`spark.checkpoint.dir` names before the next stage reads it, so a lost executor never costs
more than a part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import exact_dedup, jaccard_join, language_id, packing, secret_scan
from tickstream.llm.tables import read_table, written
from tickstream.session import run_dir


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter; the others get the predicted language if they lack one.

    Where no document has a label, no language can be told and all documents stay.
    """
    samples = language_id.labelled_samples(docs)
    found = language_id.identify(docs, samples, carried=docs.columns)
    if samples:
        found = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    lang = F.coalesce("carried.lang", "lang_pred")
    return found.select(*(lang.alias(c) if c == "lang" else F.col("carried")[c].alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    index = exact_dedup.open_index(spark, run_dir(spark, "digest-index"))
    kept = exact_dedup.deduplicate(docs, index).where("kept").select(F.col("doc_id").alias("kept_id"))
    stays = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return stays.dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates: five-word shingles, 80 per cent alike."""
    classes = jaccard_join.duplicate_classes(docs, words=5, percent=80)
    dropped = classes.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("dropped_id"))
    dropped = written(dropped, "near-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials within texts; all documents stay."""
    scanned = docs.select("doc_id", "text", F.col("source").alias("path"))
    found = written(secret_scan.secrets(scanned, secret_scan.dictionary_file()), "secrets")
    clean = secret_scan.redacted(docs, found)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents' token ids in sequences of 1024 tokens, with the place of each piece."""
    return packing.packed_documents(docs, packing.vocabulary())


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", in_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
