import hashlib
import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_decide_and_keep_clean_documents(spark, scratch):
    sentence = lambda seed, n=60: " ".join("w" + hashlib.md5(f"{seed} {i}".encode()).hexdigest()[:5] for i in range(n))
    secret = f'token = "{hashlib.sha1(b"made up").hexdigest()}"'  # opens nothing
    rows = [(i, sentence(i), "en", "a") for i in range(20)]
    rows += [(30, sentence(1) + " ", None, None), (31, sentence(2).replace(" ", "\n"), "en", "a")]
    rows += [(32, sentence(3) + " added", "en", "a"), (33, None, "en", "a"), (34, "12 34", None, "a")]
    rows += [(35, f"{sentence(35)} {secret} {sentence(36)}", "en", "a"), (35, f"{sentence(35)} {secret} {sentence(36)}", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    # Names that the stages use themselves.
    docs = docs.withColumns({name: F.lit(1) for name in ("kept_id", "dropped_id", "found_in", "found_spans", "text_sha256")})
    path = os.path.join(scratch, "documents.parquet")
    docs.write.parquet(path)

    columns = docs.columns
    docs = spark.read.parquet(path)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        target = os.path.join(scratch, name)
        stage(spark, docs, scratch).write.parquet(target)
        docs = spark.read.parquet(target)
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        if name == "secrets":
            assert docs.columns == columns
            row = docs.where("doc_id = 35").first()
            assert row.text == f'{sentence(35)} token = "[secret]" {sentence(36)}' and row.n_chars == len(row.text)
    assert kept[0] == [*range(20), 30, 31, 32, 35, 35]
    assert kept[1] == [*range(20), 30, 32, 35] and kept[2] == kept[3] == kept[4] == [*range(20), 35]


def test_empty_table(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
