import hashlib

import pytest
from pyspark.sql import functions as F

from tickstream.llm import secret_scan
from tickstream.llm.secret_scan import dictionary_file, redacted, secrets


def made_up(i):
    """A value that looks like a credential; it opens nothing."""
    return hashlib.sha1(str(i).encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f'words here token = "{made_up(i)}" and more words') for i in range(40)]
    rows += [(100 + i, f"words order number {10 ** 17 + i * 7919} and more words") for i in range(40)]
    rows += [(200, None), (201, ""), (202, f'password: "{made_up(1)}" twice secret = "{made_up(2)}" end'), (203, "plain")]
    rows += [(204, f"-----BEGIN RSA PRIVATE KEY-----\n{made_up(3) * 9}\n-----END RSA PRIVATE KEY-----")]
    return spark.createDataFrame([(i, t, "a/b", "x") for i, t in rows], "doc_id long, text string, path string, start string")


def test_finds_secrets_and_leaves_numbers(docs):
    found = secrets(docs, dictionary_file()).collect()
    assert {r.doc_id for r in found} == {*range(40), 202, 204}
    assert {(r.start, r.value) for r in found if r.doc_id == 3} == {(20, made_up(3))}


def test_redacted_texts_keep_the_rest(docs):
    clean = {r.doc_id: r.text for r in redacted(docs, secrets(docs, dictionary_file())).collect()}
    assert len(clean) == docs.count()
    assert clean[202] == 'password: "[secret]" twice secret = "[secret]" end'
    assert clean[3] == 'words here token = "[secret]" and more words'
    assert clean[204] == "[secret]"
    assert clean[200] is None and clean[203] == "plain" and "order number" in clean[101]


def test_without_rows_or_labels(spark, docs):
    assert secrets(docs.limit(0), dictionary_file()).count() == 0
    only = docs.where("doc_id = 5")
    assert secrets(only, dictionary_file()).count() == 1
    assert secrets(docs.where("doc_id = 101"), dictionary_file()).count() == 0


def test_given_labels_decide(docs):
    from tickstream.llm.secret_scan import findings

    found = findings(docs, dictionary_file())
    labelled = found.withColumn("is_secret", F.when(F.col("digits") == 1, 1.0).otherwise(0.0))
    kept = {r.doc_id for r in secrets(docs, dictionary_file(), labelled).collect()}
    assert kept >= set(range(100, 140)) and not kept & set(range(40))


def test_rare_secrets_among_many_harmless_findings(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAINING_FINDINGS", 50)
    rows = [(i, " ".join(f"commit {made_up(f'{i} {j}')} was merged today" for j in range(100))) for i in range(50)]
    rows += [(100, f'words here token = "{made_up(1)}" and more words')]
    rows += [(101, f"-----BEGIN RSA PRIVATE KEY-----\n{made_up(3) * 9}\n-----END RSA PRIVATE KEY-----")]
    docs = spark.createDataFrame([(*r, "a/b") for r in rows], "doc_id long, text string, path string")
    assert {r.doc_id for r in secrets(docs, dictionary_file()).collect()} == {100, 101}


def test_unquoted_values_and_passwords_in_addresses(spark, docs):
    """The credentials are made up and open nothing."""
    texts = {
        "DB_PASSWORD={}": "Tr0ub4dor&3xyz",
        "the password: {} and more": "hunter2hunter2",
        "at postgres://admin:{}@db.host/x": "S3cr3t!pw",
        "secret_key={}": "qWzXkvJpLtRbnGhYcMdFsQxZvKjPwT",
        "token: {}, then": "abcdefgh12345678&xyz9",
    }
    rows = [(i, text.format(value), "a/b") for i, (text, value) in enumerate(texts.items(), 300)]
    rows += [(400 + i, text, "a/b") for i, text in enumerate(("password: required", "token = request.get(name)", "-" * 80))]
    mine = spark.createDataFrame(rows, "doc_id long, text string, path string")
    both = docs.select("doc_id", "text", "path").union(mine)
    clean = {r.doc_id: r.text for r in redacted(both, secrets(both, dictionary_file())).collect()}
    assert [clean[i] for i in range(300, 305)] == [text.format("[secret]") for text in texts]
    assert [clean[i] for i, _, _ in rows[5:]] == [text for _, text, _ in rows[5:]]


def test_prose_about_private_keys_stays():
    header, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    key = lambda text: [text[a:b] for a, b, _ in secret_scan.candidates(text) if text[a:b].startswith("-----BEGIN")]
    prose = f"Every PEM file opens with {header} and the lines that follow say who to ask for help. End."
    assert key(prose) == [] and key(f"{header}\n{end}") == []
    line = (made_up(3) * 2)[:64]
    whole = f"{header}\n{line}\n{line}\nabc4Zz==\n{end}"
    assert key(f"before {whole} after") == [whole]
    assert key(f"{header}\n{line}\n{line}\nabc4Zz==\nand then prose") == [f"{header}\n{line}\n{line}\nabc4Zz=="]
    assert key(f"{header}\n{line}\nand then prose") == [f"{header}\n{line}"]
    escaped = f"{header}\\n{line}\\nabcd\\n{end}"
    assert key(f'"{escaped}\\n"') == [escaped]
