import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tickstream.llm import kneser_ney
from tickstream.llm.kneser_ney import BEGIN, document_scores, score, token_scores, tokens_of, train


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in docs}
    counts = Counter(t for r in docs if not held[r.doc_id] for t in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in document_scores(spark, folder).collect()}
    better = 0
    for r in docs:
        mine, result = tokens(r.text), found[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in mine)
        assert (result.held_out, result.n_tokens, result.train_tokens) == (held[r.doc_id], len(mine), total)
        assert result.n_known == sum(t in counts for t in mine)
        assert math.isclose(result.base_score, base, rel_tol=1e-9)
        better += result.score - base if held[r.doc_id] else 0
    assert len(found) == len(docs) and better > 0


def test_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_CHARACTERS", 20)
    texts = ["a b a c", "a b b", "c a b d d d", None, "", "e"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    model = train(docs)
    words, _, starts = tokens_of(pa.array(["a b c d e"]))
    for before in (BEGIN, words[0], words[4]):
        logs, _, _ = token_scores(model, words, np.full(len(words), before))
        unknown, _, _ = token_scores(model, tokens_of(pa.array(["zz"]))[0][:1], np.array([before]))
        assert math.isclose((10 ** logs).sum() + 10 ** unknown[0], 1, rel_tol=1e-9)
    assert score(docs, model).count() == len(texts)


def test_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score(docs, train(docs.limit(0))).collect()[0].n_known == 0
    assert score(docs.limit(0), train(docs)).count() == 0
