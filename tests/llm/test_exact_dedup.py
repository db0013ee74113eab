import hashlib
import re

import duckdb

from tickstream.llm.exact_dedup import EXACT_DUPLICATES_SQL, deduplicate, exact_duplicates, open_index


def test_equals_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    assert {tuple(r) for r in exact_duplicates(spark, folder).collect()} == set(duckdb.sql(EXACT_DUPLICATES_SQL).fetchall())


def test_loads_meet_in_the_index(spark, scratch):
    index = open_index(spark, scratch + "/index", buckets=4)
    load = lambda rows: spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, copies int")
    first = deduplicate(load([(5, "a  b"), (3, "a\tb"), (9, None), (8, ""), (7, "A b"), (6, "a b")]), index).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in first} == {(5, 3, 2), (3, 3, 2), (9, 8, 2), (8, 8, 2), (7, 7, 1), (6, 6, 1)}
    second = deduplicate(load([(1, "a b"), (2, "new"), (4, "new"), (None, "new")]), index).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in second} == {(1, 3, False), (2, 2, True), (4, 2, False), (None, 2, False)}
    digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", "a\tb").encode()).digest()
    assert bytes(next(r.digest for r in first if r.doc_id == 3)) == digest
    assert spark.table(index).count() == 5
    assert deduplicate(load([]), index).count() == 0
