import os

import numpy as np
import pytest
import sentencepiece

from tickstream.llm.merge_dropout import LACKING, Encoder, Vocabulary, decode, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with odd characters.
TEXTS = [
    "", " ", "a", "  two  spaces ", "tab\tand\r\nlines\n\n", "naïve Übergröße, ça été", "日本語 \U0001f600 \x00", "x" * 3000,
    "the unbelievable internationalisation of everything", "</s> <unk> <0x41>", "aaaa aaaaaaa aa",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(MODEL)


def test_without_dropout_equals_the_model(vocabulary, data_root):
    import pyarrow.parquet as pq

    texts = TEXTS + [x for x in pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"].to_pylist() if x]
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoder = Encoder(vocabulary, 0, 0)
    for text in texts:
        assert encoder.encode(text).tolist() == model.encode(text)


@pytest.mark.parametrize("rate", [0.1, 0.5, 1.0])
def test_segmentations_vary_and_decode_alike(vocabulary, rate):
    encoder = Encoder(vocabulary, rate, seed=3)
    for text in [*TEXTS, "a mark ▁ within"]:
        assert vocabulary.decode(encoder.encode(text)) == text
    text = TEXTS[8]
    assert encoder.encode(text, 1).tolist() == Encoder(vocabulary, rate, seed=3).encode(text, 1).tolist()
    if rate < 1:
        assert len({tuple(encoder.encode(text, key)) for key in range(100)}) > 50
        assert encoder.encode(text).tolist() != Encoder(vocabulary, rate, seed=4).encode(text).tolist()
    else:
        assert len(encoder.encode("ab cd")) == 6


def plain_merges(vocabulary, word, key, below):
    """The best pair of neighbours merges until none is left; a skipped pair waits until a neighbour changes."""
    parts, skipped = [(at, x) for at, x in enumerate(word)], set()
    while True:
        pairs = [
            (vocabulary.rank[a + b], at, n)
            for n, ((at, a), (_, b)) in enumerate(zip(parts, parts[1:]))
            if a + b in vocabulary.rank and (at, len(a), len(b)) not in skipped
        ]
        if not pairs:
            return [x for _, x in parts]
        _, at, n = min(pairs)
        a, b = parts[n][1], parts[n + 1][1]
        value = (key ^ (at * 0x9E3779B1 + len(a + b) * 0x85EBCA77)) * 0x9E3779B97F4A7C15 % 2 ** 64
        if value >> 32 < below:
            skipped.add((at, len(a), len(b)))
        else:
            parts[n:n + 2] = [(at, a + b)]


def test_every_occurrence_follows_the_plain_merges(vocabulary):
    words = [" unbelievable", " internationalisation", "  x", " Übergröße", " a", " \U0001f600b", " ▁", " " + "ab" * 40, " aaaaaaaaaa"]
    text = "".join(words * 40)[1:]
    for rate in (0, 0.1, 0.5, 1):
        encoder = Encoder(vocabulary, rate, seed=5)
        keys = encoder.word_keys(np.full(len(words) * 40, 7), np.arange(len(words) * 40)).tolist()
        want = []
        for word, key in zip(words * 40, keys):
            parts = plain_merges(vocabulary, word, key, encoder.below)
            assert vocabulary.segment(word, key, encoder.below) == [vocabulary.ids.get(x, LACKING) for x in parts]
            for part in parts:
                want += [vocabulary.ids[part]] if part in vocabulary.ids else [vocabulary.bytes[x] for x in part.encode()]
        assert encoder.encode(text, 7).tolist() == want


def test_copies_of_a_text_are_drawn_anew(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'the unbelievable internationalisation of everything' AS text")
    assert encode(docs, MODEL).select("pieces").distinct().count() > 500


def test_round_trip_in_tables(spark):
    rows = list(enumerate([*TEXTS, None, TEXTS[3]])) + [(None, "no id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, pieces string")
    back = decode(encode(docs, MODEL, 0.2), MODEL).collect()
    assert sorted((r.doc_id or -1, r.text) for r in back) == sorted((i or -1, t or "") for i, t in rows)
    assert encode(docs.limit(0), MODEL).count() == 0
