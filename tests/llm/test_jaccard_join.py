import random
import re

import pytest

from tickstream.llm.jaccard_join import duplicate_classes


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size, percent):
    """Classes by comparing all sets that share a shingle."""
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    having, distinct = {}, {}
    for doc_id, s in sorted(sets.items()):
        if not s:
            continue
        if s in distinct:
            root[find(doc_id)] = find(distinct[s])
            continue
        distinct[s] = doc_id
        counts = {}
        for x in s:
            for other in having.setdefault(x, []):
                counts[other] = counts.get(other, 0) + 1
            having[x].append(doc_id)
        for other, common in counts.items():
            if 100 * common >= percent * (len(s) + len(sets[other]) - common):
                a, b = sorted((find(doc_id), find(other)))
                root[b] = a
    return {(doc_id, len(s), find(doc_id)) for doc_id, s in sets.items()}


def classes(spark, rows, size, percent):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int")
    return {tuple(r) for r in duplicate_classes(docs, size, percent).collect()}


@pytest.mark.parametrize("size, percent, seed", [(3, 90, 1), (5, 80, 2), (3, 80, 3)])
def test_equals_brute_force_on_edited_texts(spark, size, percent, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([4, 12, 40, 120, 500]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) * (100 - percent) // 250))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[rng.randint(0, 1):]))
    texts += [None, "", " \t\n", "one", "One", "one two", "ONE  two", "É é", texts[0], texts[0].upper()]
    rows = list(enumerate(texts))
    assert classes(spark, rows, size, percent) == brute_force(rows, size, percent)


def test_documents_equal_brute_force(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    assert classes(spark, rows, 5, 80) == brute_force(rows, 5, 80)


def test_empty_table(spark):
    assert classes(spark, [], 5, 80) == set()
