"""Language identification by cross-parsing.

For every language a suffix automaton is built over a sample of labelled text.  A text is
then parsed against each automaton into phrases, each the longest match that occurs in the
sample.  Text of the same language repeats long stretches of the sample, so it needs the
fewest phrases; phrase counts are normalised by the logarithm of the sample's length, which
makes them an estimate of cross entropy.

All texts of a batch are parsed side by side, as equal stretches that advance one letter per
step through one table of transitions.

Defined cases: a text that is null or has no letter gets `und` and score 0, as does every
text when nothing is labelled.  Of languages that tie, the first by name wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.llm.tables import read_table
from tickstream.llm.words import slices

UNDETERMINED = "und"
#: Letters of labelled text that each language's automaton is built over.
SAMPLE_LETTERS = 20_000
#: Labelled documents a language's sample is taken from, and the most letters of each.
SAMPLE_DOCUMENTS = 100
DOCUMENT_LETTERS = 1_000
#: Letters parsed as one stretch; phrases end where a stretch does, for all languages alike.
STRETCH = 256


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, size = [-1], [0]
    last = 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        size.append(size[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at != -1:
            target = moves[at][symbol]
            if size[at] + 1 == size[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                size.append(size[at] + 1)
                link.append(link[target])
                while at != -1 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


class Parser:
    """Automata of all languages in one transition table, and the parse of many texts.

    A table entry holds the next state times two, plus one where a new phrase begins.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = {name: " ".join(spaced(samples[name]).split()) for name in self.languages}
        self.letters = "".join(sorted(set("".join(texts.values())) - {" "}))
        codes = {letter: code for code, letter in enumerate(" " + self.letters)}
        self.width = len(codes) + 1
        tables, self.starts, self.cost, base = [], [], [], 0
        for name in self.languages:
            moves = suffix_automaton([codes[x] for x in texts[name]])
            again = np.full(self.width, base * 2 + 1, dtype=np.int32)
            for symbol, target in moves[0].items():
                again[symbol] = (base + target) * 2 + 1
            table = np.repeat(again[None, :], len(moves), axis=0)
            for state, targets in enumerate(moves):
                if state:
                    table[state, list(targets)] = [(base + t) * 2 for t in targets.values()]
            tables.append(table)
            self.starts.append(base)
            self.cost.append(np.log2(len(texts[name]) + 2))
            base += len(moves)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, dtype=np.int32)
        self._codes = None

    def symbols(self, text: str) -> np.ndarray:
        """Codes of a text's characters: 0 for all but letters, the last for unseen letters."""
        if self._codes is None:
            everything = np.arange(0x110000, dtype=np.uint32)
            letters = np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000)
            self._codes = np.where(letters, self.width - 1, 0).astype(np.int16)
            self._codes[[ord(x) for x in self.letters]] = np.arange(1, len(self.letters) + 1)
            del everything
        return self._codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and each text's number of letters."""
        lowered = [x.lower() + "\n" for x in texts]
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in lowered])
        symbols = self.symbols("".join(lowered))
        kept = symbols != 0
        letters = np.bincount(owner[kept], minlength=len(texts))
        kept[1:] |= symbols[:-1] != 0
        symbols, owner = symbols[kept], owner[kept]
        counts = np.bincount(owner, minlength=len(texts))
        stretches = -(-counts // STRETCH)
        begins = np.concatenate([[0], np.cumsum(counts)])[:-1]
        text = np.repeat(np.arange(len(texts)), stretches)
        place = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = begins[text] + place * STRETCH
        size = np.minimum(counts[text] - place * STRETCH, STRETCH)
        order = np.argsort(-size, kind="stable")
        start, size, text = start[order], size[order], text[order]
        state = np.repeat(np.array(self.starts, dtype=np.int32)[:, None], len(start), axis=1)
        needed = np.zeros(state.shape, dtype=np.int32)
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        for step, lanes in enumerate(active.tolist()):
            codes = symbols[start[:lanes] + step]
            moved = self.table[state[:, :lanes] * self.width + codes]
            needed[:, :lanes] += moved & 1
            state[:, :lanes] = moved >> 1
        total = np.stack([np.bincount(text, weights=row, minlength=len(texts)) for row in needed])
        return total, letters

    def judge(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how far it leads the next one (0 to 1)."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        phrases, letters = self.phrases(texts)
        entropy = (phrases + 1) * np.array(self.cost)[:, None]
        best = entropy.argmin(axis=0)
        ranked = np.sort(entropy, axis=0)
        rival = ranked[1] if len(ranked) > 1 else np.maximum(ranked[0], (letters + 1) * self.cost[0])
        known = letters > 0
        names = [self.languages[x] if y else UNDETERMINED for x, y in zip(best, known)]
        return names, np.where(known, 1 - ranked[0] / rival, 0.0)


def spaced(text: str) -> str:
    """Lower-cased letters with everything else as spaces."""
    return "".join(x if x.isalpha() else " " for x in text.lower())


def labelled_samples(labelled: DataFrame) -> dict[str, str]:
    """A bounded sample of labelled text (doc_id, text, lang) per language.

    Documents are drawn by the hash of their id.  The limit is applied in each task before the
    shuffle, and what reaches the driver is at most SAMPLE_LETTERS per language.
    """
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "doc_id", F.substring("text", 1, DOCUMENT_LETTERS).alias("text"))
        .withColumn("draw", F.row_number().over(draw))
        .where(F.col("draw") <= SAMPLE_DOCUMENTS)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("draw", "text"))).alias("texts"))
        .select("lang", F.substring(F.concat_ws(" ", "texts.text"), 1, SAMPLE_LETTERS).alias("text"))
    )
    return {row.lang: row.text for row in rows.collect()}


def identify(docs: DataFrame, samples: dict[str, str], carried: list[str] = []) -> DataFrame:
    """Language of documents (doc_id, text): doc_id, lang_pred and score.

    Columns named in `carried` come along in a struct of that name.
    """
    parser = docs.sparkSession.sparkContext.broadcast(Parser(samples))
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    if carried:
        columns.append(F.struct(*carried).alias("carried"))
    wanted = docs.select(*columns)

    def judge(batches):
        for batch in batches:
            texts = batch.column(1)
            for low, high in slices(texts, 1_000_000):
                part = [x or "" for x in texts.slice(low, high - low).to_pylist()]
                names, score = parser.value.judge(part)
                rest = [column.slice(low, high - low) for column in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(names, pa.string()), pa.array(score, pa.float64()), *rest],
                    names=["doc_id", "lang_pred", "score", *batch.schema.names[2:]],
                )

    schema = StructType().add("doc_id", "long").add("lang_pred", "string").add("score", "double")
    for field in wanted.schema.fields[2:]:
        schema = schema.add(field)
    return wanted.mapInArrow(judge, schema)


def held_out(part: int, of: int) -> F.Column:
    """Whether a document belongs to the part kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    samples = labelled_samples(docs.where(~held_out(1, 3)))
    return identify(docs, samples).select("doc_id", held_out(1, 3).alias("held_out"), "lang_pred", "score")
