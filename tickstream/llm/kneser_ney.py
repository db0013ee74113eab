"""Interpolated modified Kneser-Ney language model over word pairs, and scores of whole texts.

Tokens are words (see `words`) and one end mark per text; each is predicted from the token
before it.  Tasks count the pairs of their texts and send each distinct one to a shard chosen
by hash, so no frequent word gathers in one task.  Shards add up the counts and store them as
sorted arrays of hashes in the shared folder; per-word statistics are sent on and stored in
the same way.  Workers map the arrays into memory to score texts, which keeps the model out
of the heap and lets all workers of a machine share one copy.

Defined cases: a null text counts as empty and has the end mark alone; a document with a null
id is used for training; without any training text every token has probability 1.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.language_id import held_out
from tickstream.llm.tables import read_table
from tickstream.llm.words import mix, slices, word_hashes
from tickstream.session import run_dir

#: Characters of training text per shard; bounds what a task holds of the model.
SHARD_CHARACTERS = 50_000_000
#: Bytes of text whose distinct pairs are counted or looked up together.
TOGETHER = 24_000_000

END, BEGIN = mix(np.array([1, 2], dtype=np.uint64))
BLOBS = "part int, kind string, keys binary, counts binary, totals array<long>"
#: Per word as context: occurrences, then followers seen once, twice and more often; per word
#: as follower: distinct words before it.
CONTEXT_FIELDS = ("count", "once", "twice", "often")


# Files of sorted arrays


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Writes an array into the shared folder; a repeated task replaces the file as a whole."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    handle, draft = tempfile.mkstemp(prefix=name, suffix=".npy")
    os.close(handle)
    part = f"{path}/.{os.path.basename(draft)}"
    os.unlink(draft)
    with files.open_output_stream(part) as out:
        np.save(out, values)
    files.move(part, f"{path}/{name}.npy")


_mapped: dict[tuple[str, str], np.ndarray] = {}


def mapped(folder: str, name: str) -> np.ndarray:
    """An array of the shared folder, mapped into memory.

    Where the folder is not mounted, a copy is mapped whose file is removed at once; the
    system frees its space when the worker ends.
    """
    if (folder, name) not in _mapped:
        files, path = fs.FileSystem.from_uri(folder)
        path = f"{path}/{name}.npy"
        copy = None
        if not isinstance(files, fs.LocalFileSystem):
            handle, copy = tempfile.mkstemp(suffix=".npy")
            with os.fdopen(handle, "wb") as out, files.open_input_stream(path) as data:
                while block := data.read(1 << 22):
                    out.write(block)
            path = copy
        small = os.path.getsize(path) < 4096
        _mapped[folder, name] = np.load(path, mmap_mode=None if small else "r")
        if copy:
            os.unlink(copy)
    return _mapped[folder, name]


def found(keys: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: where each sought value is, and whether it is there."""
    at = np.searchsorted(keys, sought)
    at[at == len(keys)] = 0
    return at, (keys[at] == sought) if len(keys) else np.zeros(len(sought), dtype=bool)


def added(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, each with the sums of its values."""
    if not len(keys):
        return [keys, *values]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return [keys[first], *(np.add.reduceat(v[order].astype(np.int64), first) for v in values)]


def joined(blobs, dtype) -> np.ndarray:
    """One array of the arrays in a column of binary values."""
    return np.frombuffer(b"".join(blobs), dtype=dtype)


# Tokens


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of the tokens before them, and where each text's tokens begin."""
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    tokens = np.full(len(words) + len(counts), END, dtype=np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    starts = starts + np.arange(len(starts))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[starts[:-1]] = BEGIN
    return tokens, before, starts


def pairs_of(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A pair as one number: 32 bits of the context's hash, then 32 of the token's."""
    return (before & np.uint64(0xFFFFFFFF00000000)) | (tokens >> np.uint64(32))


def shard_of(pairs: np.ndarray, bits: int) -> np.ndarray:
    """The shard of each pair."""
    return (mix(pairs) >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


def dealt(kind: str, parts: np.ndarray, keys: np.ndarray, counts: np.ndarray):
    """Rows of BLOBS with the keys and counts of each part; keys stay in order."""
    order = np.argsort(parts, kind="stable")
    names, first = np.unique(parts[order], return_index=True)
    for part, at in zip(names.tolist(), np.split(order, first[1:]) if len(order) else []):
        yield part, kind, keys[at].tobytes(), counts[at].tobytes(), None


def blob_batch(rows) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    columns = [pa.array(list(c), t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["part", "kind", "keys", "counts", "totals"])


# Counting


def train(docs: DataFrame) -> dict:
    """Counts a model over documents (text) and stores it in the shared folder.

    Returns what a scorer needs besides the files: their folder, the number of shards as a
    power of two, and totals.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language-model")
    texts = docs.select(F.col("text").cast("string"))
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(characters / SHARD_CHARACTERS + 1e-9))))

    def count(what):
        def counted(batches):
            for batch in batches:
                for low, high in slices(batch.column(0), TOGETHER):
                    tokens, before, _ = tokens_of(batch.column(0).slice(low, high - low))
                    if what == "words":
                        keys, counts = np.unique(tokens, return_counts=True)
                        parts = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                    else:
                        keys, counts = np.unique(pairs_of(tokens, before), return_counts=True)
                        parts = shard_of(keys, bits)
                    yield blob_batch(dealt(what, parts, keys, counts.astype(np.uint32)))

        return texts.mapInArrow(counted, BLOBS)

    def store_pairs(key, blobs):
        keys, counts = added(joined(blobs["keys"], np.uint64), joined(blobs["counts"], np.uint32))
        again = counts > 1
        save(folder, f"single-{key[0]}", keys[~again])
        save(folder, f"repeated-{key[0]}", keys[again])
        save(folder, f"counts-{key[0]}", counts[again].astype(np.uint32))
        rows = []
        context = (keys >> np.uint64(32)).astype(np.uint32)
        ids, *sums = added(context, counts, counts == 1, counts == 2, counts > 2)
        part = (ids >> np.uint32(31 - bits) >> np.uint32(1)).astype(np.int64)
        rows += dealt("contexts", part, ids, np.stack(sums, axis=1).astype(np.uint32))
        ids, distinct = added((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.ones(len(keys)))
        part = (ids >> np.uint32(31 - bits) >> np.uint32(1)).astype(np.int64)
        rows += dealt("followers", part, ids, distinct.astype(np.uint32))
        totals = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        rows.append((0, "pairs", b"", b"", totals))
        return pd.DataFrame(rows, columns=["part", "kind", "keys", "counts", "totals"])

    def store_words(key, blobs):
        kind = dict(list(blobs.groupby("kind")))
        empty = blobs.iloc[:0]
        words, followers, contexts = (kind.get(x, empty) for x in ("words", "followers", "contexts"))
        keys, counts = added(joined(words["keys"], np.uint64), joined(words["counts"], np.uint32))
        save(folder, f"words-{key[0]}", keys)
        save(folder, f"word-counts-{key[0]}", counts.astype(np.uint64))
        ids, distinct = added(joined(followers["keys"], np.uint32), joined(followers["counts"], np.uint32))
        save(folder, f"followers-{key[0]}", ids)
        save(folder, f"follower-counts-{key[0]}", distinct.astype(np.uint32))
        fields = joined(contexts["counts"], np.uint32).reshape(-1, len(CONTEXT_FIELDS))
        context_ids, *sums = added(joined(contexts["keys"], np.uint32), *fields.T)
        save(folder, f"contexts-{key[0]}", context_ids)
        save(folder, f"context-counts-{key[0]}", np.stack(sums, axis=1).astype(np.uint64))
        pairs = [sum(x) for x in zip(*kind["pairs"]["totals"])] if "pairs" in kind else [0] * 4
        return pd.DataFrame({
            "part": [key[0]], "tokens": [int(counts.sum())], "words": [len(keys)], "ids": [len(ids)],
            "distinct_pairs": [int(distinct.sum())], "pair_counts": [pairs],
            "follower_counts": [[int((distinct == n).sum()) for n in (1, 2, 3, 4)]],
        })

    pairs = count("pairs").groupBy("part").applyInPandas(store_pairs, BLOBS)
    summary = pairs.unionByName(count("words")).groupBy("part").applyInPandas(
        store_words,
        "part int, tokens long, words long, ids long, distinct_pairs long, "
        "pair_counts array<long>, follower_counts array<long>",
    ).collect()  # one row per shard
    total = lambda field: sum(row[field] for row in summary)
    each = lambda field: [sum(x) for x in zip(*(row[field] for row in summary))] or [0] * 4
    return {
        "folder": folder,
        "bits": bits,
        "parts": sorted(row.part for row in summary),
        "tokens": total("tokens"),
        "words": total("words"),
        "ids": total("ids"),
        "distinct_pairs": total("distinct_pairs"),
        "pair_discounts": discounts(each("pair_counts")),
        "word_discounts": discounts(each("follower_counts")),
        "word_counts": each("follower_counts"),
    }


def discounts(counts: list[int]) -> list[float]:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = counts
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    taken = [
        k - (k + 1) * share * above / here if here else k * share
        for k, here, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    ]
    return [0.0] + [min(max(d, 0.05), k - 0.05) for k, d in enumerate(taken, 1)]


# Scoring


def looked_up(model: dict, kind: str, sought: np.ndarray, parts: np.ndarray, width: int = 0) -> np.ndarray:
    """Values stored for sorted distinct keys, part by part; 0 where a key is unknown."""
    values = np.zeros((len(sought), width) if width else len(sought), dtype=np.int64)
    keys_of, values_of = {
        "words": ("words", "word-counts"),
        "followers": ("followers", "follower-counts"),
        "contexts": ("contexts", "context-counts"),
        "pairs": ("repeated", "counts"),
    }[kind]
    for part in model["parts"]:
        mine = np.flatnonzero(parts == part)
        if not len(mine):
            continue
        at, there = found(mapped(model["folder"], f"{keys_of}-{part}"), sought[mine])
        values[mine[there]] = mapped(model["folder"], f"{values_of}-{part}")[at[there]]
        if kind == "pairs":
            _, single = found(mapped(model["folder"], f"single-{part}"), sought[mine])
            values[mine[single]] = 1
    return values


def token_scores(model: dict, tokens: np.ndarray, before: np.ndarray):
    """Per token: log10 probability, count in training, and smoothed log10 frequency."""
    bits = model["bits"]
    top = lambda x: (x >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)

    words, word_at = np.unique(tokens, return_inverse=True)
    counts = looked_up(model, "words", words, top(words))
    base = np.log10((counts + 0.5) / (model["tokens"] + 0.5 * (model["words"] + 1)))

    ids = words >> np.uint64(32)
    distinct = looked_up(model, "followers", ids.astype(np.uint32), top(words))
    taken = np.array(model["word_discounts"])
    pairs_total = max(model["distinct_pairs"], 1)
    n1, n2, *_ = model["word_counts"]
    freed = taken[1] * n1 + taken[2] * n2 + taken[3] * (model["ids"] - n1 - n2)
    general = np.maximum(distinct - taken[np.minimum(distinct, 3)], 0) / pairs_total
    general += (freed / pairs_total if model["distinct_pairs"] else 1.0) / (model["ids"] + 1)

    pairs, pair_at = np.unique(pairs_of(tokens, before), return_inverse=True)
    pair_counts = looked_up(model, "pairs", pairs, shard_of(pairs, bits))[pair_at]
    contexts, context_at = np.unique(before, return_inverse=True)
    stats = looked_up(
        model, "contexts", (contexts >> np.uint64(32)).astype(np.uint32), top(contexts), len(CONTEXT_FIELDS)
    )
    taken = np.array(model["pair_discounts"])
    seen = np.maximum(stats[:, 0], 1)
    weight = np.where(stats[:, 0] > 0, stats[:, 1:] @ taken[1:] / seen, 1.0)
    own = np.maximum(pair_counts - taken[np.minimum(pair_counts, 3)], 0) / seen[context_at]
    probability = own + weight[context_at] * general[word_at]
    return np.log10(probability), counts[word_at], base[word_at]


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Scores documents (doc_id, text): doc_id, n_tokens, n_known, base_score and score."""

    def scored(batches):
        for batch in batches:
            for low, high in slices(batch.column(1), TOGETHER):
                tokens, before, starts = tokens_of(batch.column(1).slice(low, high - low))
                logs, counts, base = token_scores(model, tokens, before)
                add = lambda x: np.add.reduceat(x, starts[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(np.diff(starts)),
                        pa.array(add((counts > 0).astype(np.int64))),
                        pa.array(add(base)),
                        pa.array(add(logs)),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out(1, 5)))
    return score(docs, model).select(
        "doc_id",
        held_out(1, 5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model["tokens"]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
