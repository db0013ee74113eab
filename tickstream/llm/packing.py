"""Packing of tokenised documents into sequences of a fixed length.

Documents are tokenised once into pieces no longer than a sequence.  Pieces are dealt at
random over tasks, and each task packs its share by bounded-space best fit: a fixed number
of sequences is open, a bitset holds which amounts of free space occur among them, and a
piece goes where it leaves the least space.  When nothing fits and all are open, the fullest
one closes.  What is still open at a task's end is fitted together in the same way.  Within a
group of some thousand pieces the longer ones come first.  The token ids are shuffled once, with
their pieces.

Defined cases: a null text counts as empty and gives a piece with the end token alone; rows
with equal ids are separate documents.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table
from tickstream.llm.words import slices

SEQUENCE_LENGTH = 1024
END_ID = 2
#: Special tokens of the vocabulary.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Sequences open at a time in a task.
OPEN_SEQUENCES = 1024
#: Pieces that a task sorts by length at a time; about as many as fill the open sequences.
SORTED_TOGETHER = 2 * OPEN_SEQUENCES
#: Bytes of text whose pieces one task packs, ids included; more of them waste less space at the
#: task's end.  A token covers at least a byte and takes four.
TEXT_PER_TASK = 32_000_000

#: Packed pieces that a task returns at a time.
PIECES_RETURNED = 2000

#: How the vocabulary's text is split before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_encoders = {}


def encoder(ranks_file: str, special_tokens: dict[str, int] | None = None):
    """The worker's encoder for a vocabulary, loaded once: takes a text, returns its ids.

    The names in `special_tokens` become their ids; those of others are ordinary text.
    """
    known = ranks_file, *sorted((special_tokens or {}).items())
    if known not in _encoders:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens or {}
        )
        _encoders[known] = partial(encoding.encode, allowed_special="all") if special_tokens else encoding.encode_ordinary
    return _encoders[known]


def token_pieces(
    docs: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH, special_tokens: dict[str, int] | None = None
) -> DataFrame:
    """Tokenises documents (doc_id, text) and cuts those longer than `length`.

    Returns doc_id, piece, start, length, the ids and their CRC-32 as little-endian numbers of four
    bytes.  All pieces of a cut document are `length` long but the first, which takes the remainder.
    """

    def tokenise(batches):
        encode = encoder(ranks_file, special_tokens)
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            texts = batch.column(1)
            for low, high in slices(texts, 1_000_000):
                ids = batch.column(0).slice(low, high - low).to_pylist()
                rows = []
                for doc_id, text in zip(ids, texts.slice(low, high - low).to_pylist()):
                    content = array("I", encode(text or "")).tobytes() + end
                    total = len(content) // 4
                    cuts = [0, *range(total % length or length, total + 1, length)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = content[4 * a:4 * b]
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(part), np.frombuffer(part, "<i4")))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenise, schema)


class OpenBins:
    """Open sequences by free space: a bitset of the amounts that occur, and who has them."""

    def __init__(self, length: int):
        self.free = 0
        self.members: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = 0

    def add(self, member: int, free: int) -> None:
        self.members[free].append(member)
        self.free |= 1 << free
        self.count += 1

    def take(self, needed: int = 0) -> tuple[int, int] | None:
        """Removes the fullest open sequence with at least this much free space."""
        fitting = self.free >> needed
        if not fitting:
            return None
        space = needed + (fitting & -fitting).bit_length() - 1
        member = self.members[space].pop()
        if not self.members[space]:
            self.free ^= 1 << space
        self.count -= 1
        return member, space


def best_fit(lengths: np.ndarray, length: int, open_sequences: int) -> tuple[np.ndarray, np.ndarray]:
    """Packs pieces in the order given; returns each piece's sequence and its offset there."""
    bins = OpenBins(length)
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    made = 0
    for at, size in enumerate(lengths.tolist()):
        found = bins.take(size)
        if found is None:
            if bins.count >= open_sequences:
                bins.take()
            found = made, length
            made += 1
        member, space = found
        sequence[at], offset[at] = member, length - space
        if space > size:
            bins.add(member, space - size)

    # Fit the sequences that are still open into each other, the fullest first.
    moved = {}
    rest, bins_left = [], OpenBins(length)
    while (found := bins.take()) is not None:
        rest.append(found)
    for member, space in rest:
        size = length - space
        host = bins_left.take(size)
        if host is None:
            bins_left.add(member, space)
        else:
            moved[member] = host[0], length - host[1]
            if host[1] > size:
                bins_left.add(host[0], host[1] - size)
    if moved:
        target, shift = np.arange(made), np.zeros(made, dtype=np.int64)
        for member, (host, start) in moved.items():
            target[member], shift[member] = host, start
        offset += shift[sequence]
        sequence = target[sequence]
    return sequence, offset


def pack(
    pieces: DataFrame, tasks: int, length: int = SEQUENCE_LENGTH, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Packs pieces (see token_pieces) in a number of tasks; adds sequence_id and offset.

    A task takes its pieces in a fixed random order, so a repeated task packs alike, and sorts
    them by length in groups: long pieces first leave gaps that the short ones fill.  The pieces of
    a sequence come one after the other, in the order of their offsets.
    """
    dealt = pieces.withColumn("order", F.xxhash64("doc_id", "piece", "ids_crc32")).repartition(tasks, "order")

    def place(batches):
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        share = pa.Table.from_batches(batches)
        del batches
        lengths = share["length"].to_numpy()
        taken = np.argsort(share["order"].to_numpy(), kind="stable")
        taken = taken[np.lexsort((-lengths[taken], np.arange(len(taken)) // SORTED_TOGETHER))]
        sequence, offset = best_fit(lengths[taken], length, open_sequences)
        inside = np.lexsort((offset, sequence))
        taken, sequence, offset = taken[inside], sequence[inside] + (TaskContext.get().partitionId() << 40), offset[inside]
        share = share.drop_columns(["order"])
        for at in range(0, len(taken), PIECES_RETURNED):
            part = slice(at, at + PIECES_RETURNED)
            found = share.take(pa.array(taken[part])).append_column("sequence_id", pa.array(sequence[part]))
            yield from found.append_column("offset", pa.array(offset[part])).combine_chunks().to_batches()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(place, f"{columns}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, ranks_file: str, special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Tokenises and packs documents; one row per piece with its place, its ids and their checksum.

    The pieces of a sequence lie together in the order of their offsets, so its ids are those of
    its rows one after the other.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")).cast("long"))).first()[0] or 0
    return pack(token_pieces(docs, ranks_file, special_tokens=special_tokens), size // TEXT_PER_TASK + 1)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens.

    `tokenizer_dir` holds `byte_bpe_50k.tiktoken`; by default TOKENIZER_DIR names it.  As the
    vocabulary's own tokenizer does by default, the name of its special token gives that token.
    """
    return packed_documents(read_table(spark, data_dir, "documents"), vocabulary(tokenizer_dir), SPECIAL_TOKENS)


def vocabulary(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary's file in the tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
