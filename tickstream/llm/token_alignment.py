"""Alignment of two tokenizers' tokens over the same bytes of a text.

The tokens of both sides cover a text's bytes one after the other.  Every token points to the
token overlapping it that reaches farthest to the right; one that nothing overlaps farther
points to itself.  Doubling all pointers at once (every token takes over its successor's
pointer) leads each to the last token of its group in a logarithmic number of rounds, and
tokens with the same last token belong together.  So a group ends wherever both sides end.

`align` gives the groups of each document and its links, the pairs of overlapping tokens;
`link_counts` counts the links of the whole corpus, from which a vocabulary can be mapped to
the other; `link_sums` holds each document's links against those counts.

Defined cases: null and empty texts, and texts that a tokenizer does not give back byte by
byte, have no tokens, groups or links; rows with equal or without ids are separate documents;
other columns are ignored.  A task handles about a megabyte of text at a time, or one text if
that is longer (some 150 bytes of memory for each byte of text).
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.packing import encoder, vocabulary
from tickstream.llm.tables import read_table, written
from tickstream.llm.words import slices

#: Most link pairs whose counts are broadcast (about 20 MB).
FREQUENT_PAIRS = 1 << 19

LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups", pa.string()), ("links", pa.list_(LINK)),
])
ALIGNED_DDL = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a: int, b: int, n: int>>"
)

_sides = {}


class ByteSide:
    """The byte-level tokenizer: ids of texts, and each id's length in bytes."""

    def __init__(self, ranks_file: str):
        self.encode = encoder(ranks_file)
        with open(ranks_file, "rb") as lines:
            sizes = {int(b): len(base64.b64decode(a)) for a, b in map(bytes.split, lines)}
        self.lengths = np.zeros(max(sizes) + 1, dtype=np.int64)
        self.lengths[list(sizes)] = list(sizes.values())

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [self.encode(" " + text) for text in texts]


class PieceSide:
    """The SentencePiece tokenizer, which puts a space before a text itself."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.piece_size())]
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths = np.array([len(piece) for piece in self.pieces], dtype=np.int64)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def written_out(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def sides(ranks_file: str, model_file: str) -> tuple[ByteSide, PieceSide]:
    """The worker's tokenizers, loaded once."""
    files = ranks_file, model_file
    if files not in _sides:
        _sides[files] = ByteSide(ranks_file), PieceSide(model_file)
    return _sides[files]


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups, from 0, of two rows of tokens given by the ends of their bytes."""
    # The token of the other side that holds a token's last byte is the one reaching farthest.
    over_a = np.searchsorted(b_ends, a_ends - 1, side="right")
    over_b = np.searchsorted(a_ends, b_ends - 1, side="right")
    itself = np.arange(len(b_ends)) + len(a_ends)
    successor = np.concatenate([over_a + len(a_ends), np.where(a_ends[over_b] > b_ends, over_b, itself)])
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            break
        successor = farther
    last = np.zeros(len(successor), dtype=np.int64)
    last[successor] = 1
    group = (np.cumsum(last) - last)[successor]
    return group[:len(a_ends)], group[len(a_ends):]


def links(a_ends: np.ndarray, a_lengths: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as positions on both sides."""
    first = np.searchsorted(b_ends, a_ends - a_lengths, side="right")
    count = np.searchsorted(b_ends, a_ends - 1, side="right") - first + 1
    a = np.repeat(np.arange(len(a_ends)), count)
    within = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
    return a, first[a] + within


class GroupWriter:
    """Writes groups as text: `a1,a2|b1;a3|b2,b3`, the ids of both sides group by group."""

    def __init__(self, ids: int):
        texts = np.array([str(i) for i in range(ids)], dtype="S")
        width = texts.dtype.itemsize
        self.digits = np.zeros((ids, width + 1), dtype=np.uint8)
        self.digits[:, :width] = texts.view(np.uint8).reshape(ids, width)
        self.digits[:, width] = ord(",")
        self.used = self.digits > 0

    def write(self, a_ids, b_ids, a_group, b_group) -> tuple[bytes, np.ndarray]:
        """The text of all groups, each token followed by a separator, and where each group ends."""
        groups = int(b_group[-1]) + 1
        a_count, b_count = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        a_at = np.arange(len(a_ids)) + (np.cumsum(b_count) - b_count)[a_group]
        b_at = np.arange(len(b_ids)) + np.cumsum(a_count)[b_group]
        order = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        order[a_at], order[b_at] = a_ids, b_ids
        rows, used = self.digits[order], self.used[order]
        rows[a_at[np.cumsum(a_count) - 1], -1] = ord("|")
        last = b_at[np.cumsum(b_count) - 1]
        rows[last, -1] = ord(";")
        return rows[used].tobytes(), np.cumsum(used.sum(axis=1))[last]


def aligned_texts(texts: list[str | None], first: ByteSide, second: PieceSide, writer: GroupWriter) -> list[pa.Array]:
    """The columns of `align` but the id, for some texts."""
    a_lists, b_lists = first.ids([t or "" for t in texts]), second.ids([t or "" for t in texts])
    for at, (text, a, b) in enumerate(zip(texts, a_lists, b_lists)):
        content = b" " + text.encode() if text else b""
        if not content or first.lengths[a].sum() != len(content) or second.written_out(b) != content:
            a_lists[at] = b_lists[at] = []
    flat = lambda lists: np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=sum(map(len, lists)))
    a_ids, b_ids = flat(a_lists), flat(b_lists)
    n_a, n_b = np.array([len(x) for x in a_lists]), np.array([len(x) for x in b_lists])
    nothing = np.zeros(len(texts), dtype=np.int64)
    if not len(a_ids):
        no_links = pa.array([[]] * len(texts), pa.list_(LINK))
        return [pa.array(nothing)] * 4 + [pa.array([""] * len(texts)), no_links]

    # Both sides of a text cover the same bytes, so all texts are handled as one.
    a_lengths = first.lengths[a_ids]
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(second.lengths[b_ids])
    a_group, b_group = group_ends(a_ends, b_ends)
    owner = np.repeat(np.arange(len(texts)), n_b)
    ends_group = np.flatnonzero(np.diff(b_group, append=b_group[-1] + 1))
    n_groups = np.bincount(owner[ends_group], minlength=len(texts))

    text, group_stops = writer.write(a_ids, b_ids, a_group, b_group)
    stops = np.concatenate([[0], group_stops])[np.cumsum(n_groups)].tolist()
    groups = [text[a:b - 1] if b > a else b"" for a, b in zip([0, *stops], stops)]

    a_at, b_at = links(a_ends, a_lengths, b_ends)
    pairs = len(first.lengths) * len(second.lengths)
    keys = owner[b_at] * pairs + a_ids[a_at] * len(second.lengths) + b_ids[b_at]
    keys, times = np.unique(keys, return_counts=True)
    document, pair = np.divmod(keys, pairs)
    a, b = np.divmod(pair, len(second.lengths))
    found = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a, b, times)], fields=list(LINK))
    starts = np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32)
    return [
        pa.array(n_a.astype(np.int64)), pa.array(n_b.astype(np.int64)), pa.array(n_groups.astype(np.int64)),
        pa.array(np.bincount(owner[b_at], minlength=len(texts)).astype(np.int64)),
        pa.array(groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(starts), found),
    ]


def align(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Aligns the tokens of documents (doc_id, text).

    Side a is the byte-level vocabulary of `ranks_file` over a space and the text, side b the
    SentencePiece model of `model_file` over the text.  Names of special tokens are plain text.
    Returns the numbers of tokens, groups and links, the groups as text (see GroupWriter), and
    the distinct links with the number of times that the document has them.
    """

    def aligned(batches):
        first, second = sides(ranks_file, model_file)
        writer = GroupWriter(max(len(first.lengths), len(second.lengths)))
        for batch in batches:
            for low, high in slices(batch.column(1), 1_000_000):
                part = batch.slice(low, high - low)
                columns = aligned_texts(part.column(1).to_pylist(), first, second, writer)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema=ALIGNED)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(aligned, ALIGNED_DDL)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (a, b) is linked in all documents, and whether b has no
    stronger partner: the rows marked `best` map vocabulary b to vocabulary a."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
    counts = written(pairs.agg(F.sum("link.n").alias("count")), "link-counts")
    # One row per id of a vocabulary.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_sums(aligned: DataFrame, counts: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Per document (column `row`): links whose pair is a best one, and the sum of all links' counts.

    Pairs that make up more than one in `frequent_pairs` of all links are fewer than that, so
    their counts are broadcast, and no other pair has enough links to crowd a task of the join.
    """
    least = (counts.agg(F.sum("count")).first()[0] or 0) // frequent_pairs + 1
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    frequent, rare = F.broadcast(counts.where(F.col("count") >= least)), counts.where(F.col("count") < least)

    def sums(found: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("n")).otherwise(0))
        return found.groupBy("row").agg(best.alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    both = sums(links.join(frequent, ["a", "b"])).unionByName(
        sums(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    )
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links of every document, with a digest of the groups in place of their text.

    `tokenizer_dir` holds `byte_bpe_50k.tiktoken` and `piece_bpe_32k.model`; by default
    TOKENIZER_DIR names it.
    """
    ranks_file = vocabulary(tokenizer_dir)
    model_file = os.path.join(os.path.dirname(ranks_file), "piece_bpe_32k.model")
    aligned = align(read_table(spark, data_dir, "documents"), ranks_file, model_file)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumns({"row": F.monotonically_increasing_id(), "groups_sha256": digest}).drop("groups")
    aligned = written(aligned, "aligned")
    sums = link_sums(aligned, written(link_counts(aligned), "best-links"))
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
