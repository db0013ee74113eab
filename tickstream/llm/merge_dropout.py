"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

The model is of the merge type: a word starts as characters, and an agenda holds the pairs
of neighbours that may merge, the best-scored piece first.  With dropout, each candidate
merge is skipped when a hash of the seed, the document, the word's place in it and the merge's
place in the word falls below the given rate.  So every occurrence of a word is drawn anew, each
segmentation can be made again, and all decode to the same text.

Words of equal length are segmented side by side, many at a time, each with its own agenda.

Defined cases: a null or empty text has no pieces and decodes to the empty text; characters
that the vocabulary lacks, and the mark that stands for a space, are written as bytes.
"""

from __future__ import annotations

import os
import zlib
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table
from tickstream.llm.words import mix, slices

SPACE_MARK = "▁"
#: Characters of the words segmented side by side; their agendas stay in the processor's cache.
TOGETHER = 1 << 15
#: Longer words are segmented one by one, with a heap as their agenda.
SHORT = 40
#: Bits of an agenda entry that hold the place, and the entry of a pair that is no piece.
PLACE_BITS, LAST = 6, 2 ** 62
#: Odd factors that make a merge's hash from its word's key, its place and its size.
PLACE, SIZE, MIX = 0x9E3779B1, 0x85EBCA77, 0x9E3779B97F4A7C15
#: Stands for a character that the vocabulary lacks until its bytes are written.
LACKING = -1


class Vocabulary:
    """Pieces of a SentencePiece model of the merge type."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes, self.content, self.ids, self.rank = [0] * 256, [b""] * size, {}, {}
        for piece_id in range(size):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                value = int(piece[3:-1], 16)
                self.bytes[value] = piece_id
                self.content[piece_id] = bytes([value])
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id) or model.is_unused(piece_id)):
                text = piece.replace(SPACE_MARK, " ")
                self.content[piece_id] = text.encode()
                self.ids[text] = piece_id
                self.rank[text] = -model.get_score(piece_id)

    @cached_property
    def merges(self) -> Merges:
        """Tables for many words at a time, which only encoding needs."""
        return Merges(self.rank, self.ids)

    def segment(self, word: str, key: int, below: int) -> list[int]:
        """Piece ids of one word, with LACKING for each character that is no piece.

        A merge is skipped when its hash by `key` is less than `below` (of 2**32).
        """
        return [self.ids.get(part, LACKING) for part in self.merged(word, key, below)]

    def merged(self, word: str, key: int, below: int) -> list[str]:
        """Pieces of a word of any length, with a heap as the agenda."""
        rank = self.rank.get
        parts: list[str | None] = list(word)
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(score, at, at + 1, 2) for at in range(size - 1) if (score := rank(word[at:at + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, right, length = heappop(agenda)
            if parts[left] is None or parts[right] is None or len(parts[left]) + len(parts[right]) != length:
                continue
            if below and ((key ^ (left * PLACE + length * SIZE)) * MIX >> 32) & 0xFFFFFFFF < below:
                continue
            merged = parts[left] = parts[left] + parts[right]
            parts[right] = None
            following, preceding = after[right], before[left]
            after[left] = following
            if following < size:
                before[following] = left
                if (score := rank(merged + parts[following])) is not None:
                    heappush(agenda, (score, left, following, length + len(parts[following])))
            if preceding >= 0 and (score := rank(parts[preceding] + merged)) is not None:
                heappush(agenda, (score, preceding, left, len(parts[preceding]) + length))
        return [part for part in parts if part is not None]

    def decode(self, ids) -> str:
        """The text that pieces stand for."""
        return b"".join(map(self.content.__getitem__, ids))[1:].decode("utf-8", "replace")


class Merges:
    """Segments many short words side by side, each with its own agenda.

    Pieces are numbered from the best score on, so an agenda entry is the number of the merged
    piece and, in its last bits, the merge's place: the least entry is the next merge.
    """

    def __init__(self, rank: dict[str, float], ids: dict[str, int]):
        pieces = sorted(rank, key=rank.get)
        number = {piece: at for at, piece in enumerate(pieces)}
        #: Characters that are no pieces; and what lies beyond a word's ends or was merged.
        self.lacking, self.none = len(pieces), len(pieces) + 1
        self.piece_ids = np.array([*map(ids.get, pieces), LACKING], dtype=np.int32)
        self.lengths = np.array([*map(len, pieces), 1], dtype=np.uint64)
        self.letters = np.full(0x110000, self.lacking, dtype=np.int32)
        for piece, at in number.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = at
        pairs = [
            (number[x[:cut]] * (self.none + 1) + number[x[cut:]], at)
            for x, at in number.items()
            for cut in range(1, len(x))
            if x[:cut] in number and x[cut:] in number
        ]
        # A hash table with at most an eighth of its slots taken; a pair whose slot is taken has the next free one.
        bits = max(4, len(pairs).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        self.pairs, self.merged = np.full(2 ** bits + len(pairs), -1), np.zeros(2 ** bits + len(pairs), dtype=np.int64)
        keys, merged = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        slots = self.slots(keys)
        while len(keys):
            slots += self.pairs[slots] >= 0
            free = self.pairs[slots] < 0
            self.pairs[slots[free]], self.merged[slots[free]] = keys[free], merged[free]
            left = self.pairs[slots] != keys
            keys, merged, slots = keys[left], merged[left], slots[left]

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        """The first slot in which each pair may be."""
        return (pairs.astype(np.uint64) * np.uint64(MIX) >> self.shift).astype(np.int64)

    def entries(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Agenda entries of neighbouring pieces; LAST for those that do not merge."""
        pair = left * np.int64(self.none + 1) + right
        at = self.slots(pair)
        there = self.pairs[at]
        found = there == pair
        other = np.nonzero(~found & (there >= 0))
        while len(other[0]):
            at[other] += 1
            there = self.pairs[at[other]]
            found[other] = there == pair[other]
            other = tuple(x[(there >= 0) & (there != pair[other])] for x in other)
        return np.where(found, (self.merged[at] << PLACE_BITS) + place, LAST)

    def segment(self, letters: np.ndarray, keys: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words of one length (a column of letter numbers each), and how many each has."""
        size, count = letters.shape
        lane = np.arange(count)
        parts = np.full((size + 1, count), self.none, dtype=np.int64)
        parts[:size] = letters
        after = np.repeat(np.minimum(np.arange(1, size + 2), size), count)
        before = np.repeat(np.arange(-1, size) % (size + 1), count)
        agenda = np.full((size + 1, count), LAST)
        agenda[:size] = self.entries(parts[:-1], parts[1:], np.arange(size)[:, None])
        flat_parts, flat_agenda = parts.ravel(), agenda.ravel()
        while True:
            best = agenda.min(axis=0)
            lane = np.flatnonzero(best != LAST)
            if not len(lane):
                break
            best = best[lane]
            merged, place = best >> PLACE_BITS, best & (1 << PLACE_BITS) - 1
            here = place * count + lane
            if below:
                spot = place.astype(np.uint64) * np.uint64(PLACE) + self.lengths[merged] * np.uint64(SIZE)
                kept = ((keys[lane] ^ spot) * np.uint64(MIX) >> np.uint64(32)) >= below
                flat_agenda[here[~kept]] = LAST
                lane, merged, place, here = lane[kept], merged[kept], place[kept], here[kept]
            gone = after[here] * count + lane
            following = after[gone]
            flat_parts[here], flat_parts[gone], flat_agenda[gone] = merged, self.none, LAST
            after[here] = following
            following = following * count + lane
            before[following] = place
            flat_agenda[here] = self.entries(merged, flat_parts[following], place)
            place = before[here]
            preceding = place * count + lane
            flat_agenda[preceding] = self.entries(flat_parts[preceding], merged, place)
        pieces = parts[:size].T
        there = pieces != self.none
        return self.piece_ids[pieces[there]], there.sum(axis=1)


class Encoder:
    """Encodes texts; equal seeds and keys give equal segmentations."""

    def __init__(self, vocabulary: Vocabulary, rate: float, seed: int):
        self.vocabulary, self.below = vocabulary, int(rate * 2 ** 32)
        self.seed = mix(np.array([seed & 2 ** 64 - 1], dtype=np.uint64))
        self.bytes = np.array(vocabulary.bytes, dtype=np.int32)

    def word_keys(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """A key for each occurrence of a word, from its text's key and its place there."""
        return mix(mix(keys.astype(np.uint64) ^ self.seed) + places.astype(np.uint64))

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """Piece ids of a text."""
        return self.encode_all([text], [key])[0]

    def encode_all(self, texts: list[str | None], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of several texts in one array, and where each text's ids begin and the last ends."""
        texts = [" " + text if text else "" for text in texts]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        starts = np.cumsum([0, *map(len, texts)])
        if not len(codes):
            return np.zeros(0, dtype=np.int32), starts
        # Pieces join no letter to a following space, so a word with the spaces before it stands alone.
        begins = codes == 32
        begins[1:] &= ~begins[:-1]
        begins[starts[:-1][np.diff(starts) > 0]] = True
        first = np.flatnonzero(begins)
        text_words = np.searchsorted(first, starts)
        places = np.arange(len(first)) - np.repeat(text_words[:-1], np.diff(text_words))
        word_keys = self.word_keys(np.repeat(np.array(keys, dtype=np.uint64), np.diff(text_words)), places)

        letters = self.vocabulary.merges.letters[codes]
        words, ids, counts = self.segmented(codes, letters, first, word_keys)
        word_counts = np.empty(len(first), dtype=np.int64)
        word_counts[words] = counts
        word_ends = np.concatenate([[0], np.cumsum(word_counts)])
        found = np.empty(len(ids), dtype=np.int32)
        found[np.repeat(word_ends[words] - np.cumsum(counts) + counts, counts) + np.arange(len(ids))] = ids
        return self.with_bytes(found, word_ends[text_words], codes[letters == self.vocabulary.merges.lacking])

    def segmented(self, codes, letters, first, keys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words by length: their numbers, the piece ids of all, and how many each has."""
        sizes = np.diff(first, append=len(codes))
        order = np.argsort(sizes, kind="stable")
        found = []
        at = 0
        while at < len(order):
            size = int(sizes[order[at]])
            if size > SHORT:
                word = order[at:at + 1]
                text = codes[first[word[0]]:first[word[0]] + size].tobytes().decode("utf-32-le")
                ids = self.vocabulary.segment(text, int(keys[word[0]]), self.below)
                found.append((word, np.array(ids, dtype=np.int32), [len(ids)]))
            else:
                end = np.searchsorted(sizes, size, side="right", sorter=order)
                word = order[at:min(end, at + TOGETHER // size)]
                rows = letters[first[word] + np.arange(size)[:, None]]
                found.append((word, *self.vocabulary.merges.segment(rows, keys[word], self.below)))
            at += len(word)
        return tuple(np.concatenate(x) for x in zip(*found))

    def with_bytes(self, ids: np.ndarray, starts: np.ndarray, lacking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Writes the characters that the vocabulary lacks, given in order, as bytes."""
        if not len(lacking):
            return ids, starts
        widths = np.ones(len(ids), dtype=np.int64)
        widths[ids == LACKING] = 1 + (lacking >= 0x80) + (lacking >= 0x800) + (lacking >= 0x10000)
        ids = np.repeat(ids, widths)
        ids[ids == LACKING] = self.bytes[np.frombuffer(lacking.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)]
        return ids, np.concatenate([[0], np.cumsum(widths)])[starts]


@lru_cache
def vocabulary(model_file: str) -> Vocabulary:
    """The worker's vocabulary, read once."""
    return Vocabulary(model_file)


def encode(docs: DataFrame, model_file: str, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Piece ids of documents (doc_id, text): doc_id, pieces.

    `rate` is the share of candidate merges skipped; 0 gives the model's own segmentation.
    """

    def encoded(batches):
        encode_all = Encoder(vocabulary(model_file), rate, seed).encode_all
        for batch in batches:
            for low, high in slices(batch.column(1), 2_000_000):
                ids = batch.column(0).slice(low, high - low)
                texts = batch.column(1).slice(low, high - low)
                flat, ends = encode_all(texts.to_pylist(), [zlib.crc32(str(x).encode()) for x in ids.to_pylist()])
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([ids, pieces], names=["doc_id", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encoded, "doc_id long, pieces array<int>"
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds the decoded text to encoded documents (doc_id, pieces); null pieces give an empty text."""

    def decoded(batches):
        text_of = vocabulary(model_file).decode
        for batch in batches:
            lists = batch.column(1)
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]).tolist()
            pieces = lists.flatten().to_numpy(zero_copy_only=False)
            texts = [text_of(pieces[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decoded, "doc_id long, pieces array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents with a tenth of the merges dropped, and the digest of what they decode to.

    `tokenizer_dir` holds `piece_bpe_32k.model`; by default TOKENIZER_DIR names it.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = encode(read_table(spark, data_dir, "documents"), model_file)
    return decode(pieces, model_file).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256")
    )
