"""Token alignment against a plain walk over both tokenizers' tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from tickstream.llm import token_alignment

#: Made up for the test; the names of special tokens are plain text.
TEXTS = [
    "Plain words, and some more words.", None, "", " ", "\n\n", "a▁b", "x<|endoftext|>y <s> </s> <0x41>",
    "naïve café \U0001f600\U0001f680 日本語", "  two  spaces\tand\ttabs\r\n", "words words words", "words words words",
    "1234567890" * 40, "anti" * 3000, "Ünïcödé " * 700, "\x00\x01",
]


def byte_tokens(tokenizer, text):
    """Ids and bytes of byte-level tokens, whose characters stand for one byte each."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return [(i, bytes(value[c] for c in tokenizer.id_to_token(i))) for i in ids]


def piece_tokens(model, text):
    content = lambda i, piece: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return [(i, content(i, model.id_to_piece(i))) for i in model.encode(text)]


def spans(tokens):
    at = 0
    for i, content in tokens:
        yield i, at, at + len(content)
        at += len(content)


def expected(rows, folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, count = [], Counter()
    for doc_id, text in rows:
        a, b = (byte_tokens(tokenizer, " " + text), piece_tokens(model, text)) if text else ([], [])
        if any(b"".join(c for _, c in side) != (" " + (text or "")).encode() for side in (a, b)):
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
        groups, links, low = [], [], 0
        for cut in cuts:
            left, right = ([t for t in side if low < t[2] <= cut] for side in (a, b))
            groups.append("|".join(",".join(str(t[0]) for t in side) for side in (left, right)))
            links += [(x[0], y[0]) for x in left for y in right if x[1] < y[2] and y[1] < x[2]]
            low = cut
        count.update(links)
        found.append((doc_id, len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return sorted(
        (doc_id, n_a, n_b, len(groups), len(links), sum(count[x] == highest[x[1]] for x in links),
         sum(count[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in found
    )


def aligned(spark, scratch, rows):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, row int")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    return sorted(map(tuple, token_alignment.document_alignments(spark, scratch).collect()))


def test_equals_a_plain_walk(spark, scratch):
    rows = list(enumerate(TEXTS))
    assert aligned(spark, scratch, rows) == expected(rows, os.environ["TOKENIZER_DIR"])


def test_rare_links_are_joined(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 2)), "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    found = found.withColumnRenamed("doc_id", "row").cache()
    counts = token_alignment.link_counts(found)
    sums = lambda most: sorted(map(tuple, token_alignment.link_sums(found, counts, most).collect()))
    assert sums(1) == sums(50) == sums(1 << 19)


def test_no_documents(spark, scratch):
    assert aligned(spark, scratch, []) == []
