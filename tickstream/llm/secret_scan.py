"""Secrets in text: patterns find candidates, and a random forest removes false positives.

Candidates are private keys, long runs of letters and digits, quoted values, values assigned to
names like `password`, quoted or not, and passwords within addresses.  The forest judges each by its length, the transitions between its characters, how
much of it is made of dictionary words, the path of its document, and the words around it.  It
is trained on labelled findings: given ones, or those of the texts themselves whose case is
clear (see `clear_cases`).

Defined cases: null and empty texts have no findings; a null path is neutral; with labels of
only one kind every finding takes that kind, and without labels all are kept.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from math import log2

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table, written

#: Labelled findings of each kind that a forest is trained on, drawn by hash where there are more.
TRAINING_FINDINGS = 10_000
#: Characters before and after a finding whose words are looked at.
NEIGHBOURHOOD = 60

#: A private key: its header, lines of key length, perhaps a shorter last one, and the end line if
#: there is one.  Line ends can be written as \\n.  A header that no such line follows is prose.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:\s*(?:Proc-Type|DEK-Info):[^\n]*)*"
    r"(?:(?:\s|\\[rn])*[A-Za-z0-9+/]{40,}={0,2}(?![A-Za-z0-9+/=]))+"
    r"(?:(?:\s|\\[rn])*[A-Za-z0-9+/]{1,39}={0,2}(?=(?:\s|\\[rn])*-----END)"
    r"|\s*\n(?=[A-Za-z+/]*[0-9=])[A-Za-z0-9+/]{1,39}={0,2}(?=\s*?(?:\n|\Z)))?"
    r"(?:(?:\s|\\[rn])*-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"
)
CANDIDATE = re.compile(
    PRIVATE_KEY +
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
    r"|(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z])[A-Za-z+/_-]{24,}={0,2}"
    r"|(?<=[:=])[ \t]*[\"'][^\s\"']{8,}[\"']"
)
#: Values that their place names as credentials: after a credential's name, or `://user:here@host`.
NAMED = (
    re.compile(
        r"(?i:passw(?:or)?d|pwd|passphrase|secret|token|credential|(?:api|access|private|auth)[_-]?key)"
        r"[A-Za-z0-9_-]{0,40}[\"']?[ \t]*[:=][ \t]*"
        r"(?:\"([^\"\n]{6,})\"|'([^'\n]{6,})'|(?!-----)([^\s\"']{5,}[^\s\"',;.)}\]]))"
    ),
    re.compile(r"://[^\s/:@\"']*:([^\s/\"']+)@"),
)
#: Words that name a credential, and words that name harmless values.
CREDENTIAL_WORDS = (
    "accesskey", "apikey", "auth", "authorization", "bearer", "credential", "credentials", "key", "passphrase",
    "passwd", "password", "private", "pwd", "secret", "token",
)
HARMLESS_WORDS = (
    "account", "card", "checksum", "commit", "digest", "doi", "example", "hash", "iban", "isbn", "md5", "order",
    "phone", "placeholder", "revision", "sha", "sha1", "sha256", "tel", "uuid", "version",
)
TRIAL_PATH = re.compile(r"(?:^|[/_.-])(?:tests?|examples?|samples?|docs?|mocks?|fixtures?)(?:[/_.-]|$)")

FEATURES = (
    "length", "digits", "class_changes", "letter_pairs", "dictionary", "entropy", "assigned", "credential_word",
    "harmless_word", "trial_path", "private_key", "named",
)
FINDINGS = f"doc_id long, start int, size int, value string, {', '.join(f'`{x}` double' for x in FEATURES)}"


class Dictionary:
    """Words of a public vocabulary, and how likely one letter follows another in them."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            pieces = json.load(file)["model"]["vocab"]
        whole = (x[:-4] for x in pieces if x.endswith("</w>"))
        self.words = {x for x in whole if len(x) >= 4 and x.isalpha()}
        pairs = Counter(word[i:i + 2] for word in self.words for i in range(len(word) - 1))
        firsts = Counter()
        for pair, n in pairs.items():
            firsts[pair[0]] += n
        self.pairs = {pair: log2(n / firsts[pair[0]]) for pair, n in pairs.items()}

    def coverage(self, value: str) -> float:
        """Share of characters within dictionary words, the longest word first at each place."""
        covered = 0
        for run in re.findall(r"[^\W\d_]+", value.lower()):
            at = 0
            while at < len(run):
                size = next((n for n in range(min(16, len(run) - at), 3, -1) if run[at:at + n] in self.words), 0)
                covered += size
                at += size or 1
        return covered / len(value)

    def likelihood(self, value: str) -> float:
        """Mean log2 probability of the character pairs; pairs that no word has count as rare."""
        value = value.lower()
        return sum(self.pairs.get(value[i:i + 2], -12.0) for i in range(len(value) - 1)) / max(1, len(value) - 1)


_dictionaries: dict[str, Dictionary] = {}


def dictionary(vocabulary_file: str) -> Dictionary:
    """The worker's dictionary, read once."""
    if vocabulary_file not in _dictionaries:
        _dictionaries[vocabulary_file] = Dictionary(vocabulary_file)
    return _dictionaries[vocabulary_file]


def character_class(x: str) -> int:
    return 0 if x.isdigit() else 1 if x.islower() else 2 if x.isupper() else 3


def candidates(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of each candidate, and whether its place names it a credential.

    Candidates can overlap, as when a long run is part of a password.
    """
    places = {}
    for match in CANDIDATE.finditer(text):
        value = match[0].strip().strip("\"'")
        start = match.start() + match[0].index(value)
        places[start, start + len(value)] = False
    for pattern in NAMED:
        for match in pattern.finditer(text):
            places[match.span(match.lastindex)] = True
    return sorted((*place, named) for place, named in places.items())


def features(value: str, before: str, after: str, path: str | None, named: bool, known: Dictionary) -> list[float]:
    """What the forest sees of a finding, in the order of FEATURES."""
    size = len(value)
    classes = [character_class(x) for x in value]
    around = re.findall(r"[a-z0-9]+", f"{before} {after}".lower().replace("_", " "))
    return [
        float(size),
        classes.count(0) / size,
        sum(a != b for a, b in zip(classes, classes[1:])) / size,
        known.likelihood(value),
        known.coverage(value),
        -sum(n / size * log2(n / size) for n in Counter(value).values()),
        float(bool(re.search(r"[:=]\s*[\"']?$", before))),
        float(any(x in CREDENTIAL_WORDS for x in around)),
        float(any(x in HARMLESS_WORDS for x in around)),
        float(bool(path and TRIAL_PATH.search(path.lower()))),
        float(value.startswith("-----BEGIN")),
        float(named),
    ]


def findings(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Candidates in whole texts of documents (doc_id, text, path), with the forest's features."""

    def found(frames):
        known = dictionary(vocabulary_file)
        for frame in frames:
            rows = []
            for doc_id, text, path in zip(frame["doc_id"], frame["text"], frame["path"]):
                for start, end, named in candidates(text or ""):
                    value = text[start:end]
                    before, after = text[max(0, start - NEIGHBOURHOOD):start], text[end:end + NEIGHBOURHOOD]
                    seen = features(value, before, after, path, named, known)
                    rows.append([doc_id, start, len(value), value, *seen])
            yield pd.DataFrame(rows, columns=["doc_id", "start", "size", "value", *FEATURES])

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("path").cast("string")]
    return docs.where(F.col("doc_id").isNotNull()).select(*columns).mapInPandas(found, FINDINGS)


def clear_cases(found: DataFrame) -> DataFrame:
    """Findings whose kind is beyond doubt, with the label is_secret."""
    named = F.col("named") == 1
    mixed = F.col("digits").between(0.05, 0.95) & (F.col("entropy") > 3)
    random = (F.col("dictionary") < 0.3) & (F.col("size") >= 20)
    # Calls and references such as ${NAME} stand for a credential but are none.
    reference = F.col("value").rlike(r"^[$%<{]|^[\w.]+[(\[]")
    secret = (F.col("private_key") == 1) | (
        mixed & (F.col("assigned") == 1) & (F.col("credential_word") == 1) & (F.col("harmless_word") == 0) & random
    ) | (
        named & ~reference & (F.col("harmless_word") == 0)
        & (((F.col("digits") > 0) & (F.col("digits") < 1)) | (random & (F.col("entropy") > 3)))
    )
    harmless = F.when(named, reference | ((F.col("digits") == 0) & (F.col("dictionary") > 0.6))).otherwise(
        (F.col("digits") == 1) | (F.col("dictionary") > 0.6)
        | ((F.col("harmless_word") == 1) & (F.col("credential_word") == 0))
    )
    label = F.when(secret, 1.0).when(harmless, 0.0)
    return found.withColumn("is_secret", label).where(F.col("is_secret").isNotNull())


def training_rows(labelled: DataFrame) -> DataFrame:
    """Distinct features with the label that most of their findings have, and a weight.

    Private keys, values named as credentials and others are drawn apart for each label, and both
    labels weigh the same in total.  So rare secrets count, however many other findings there are.
    """
    label = (F.avg(F.col("is_secret").cast("double")) >= 0.5).cast("double")
    rows = written(labelled.groupBy(*FEATURES).agg(label.alias("is_secret")), "labelled-findings")
    kinds = rows.groupBy("is_secret", "private_key", "named").count().collect()
    share, weight = F.lit(None).cast("double"), F.lit(None).cast("double")
    for secret, private_key, named, n in kinds:
        this = (F.col("is_secret") == secret) & (F.col("private_key") == private_key) & (F.col("named") == named)
        alike = sum(kind.is_secret == secret for kind in kinds)
        share = F.when(this, TRAINING_FINDINGS / n).otherwise(share)
        weight = F.when(this, TRAINING_FINDINGS / min(n, TRAINING_FINDINGS) / alike).otherwise(weight)
    drawn = F.pmod(F.xxhash64(*FEATURES), F.lit(2**40)) < share * 2**40
    return written(rows.where(drawn).withColumn("weight", weight), "training-findings")


def judged(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds to findings the forest's probability that each is a secret.

    `labelled` has the features and is_secret (1 or 0).  Every tree sees all training rows, as a
    draw for each tree could miss the only secret of its kind.
    """
    sample = training_rows(labelled)
    kinds = [row.is_secret for row in sample.select("is_secret").distinct().collect()]
    if len(kinds) < 2:
        return found.withColumn("probability", F.lit(kinds[0] if kinds else 1.0))
    vector = array_to_vector(F.array(*FEATURES))
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="is_secret", weightCol="weight", bootstrap=False, numTrees=20, maxDepth=6, seed=7
    ).fit(sample.withColumn("features", vector))
    scored = forest.transform(found.withColumn("features", vector))
    return scored.withColumn("probability", vector_to_array("probability")[1]).select(*found.columns, "probability")


def secrets(docs: DataFrame, vocabulary_file: str, labelled: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """Secrets in documents (doc_id, text, path): doc_id, start, size, value and probability.

    `start` counts characters from 0.  Findings less probable than `least` are removed.
    """
    found = written(findings(docs, vocabulary_file), "findings")
    labelled = clear_cases(found) if labelled is None else labelled
    return judged(found, labelled).where(F.col("probability") >= least).select("doc_id", "start", "size", "value", "probability")


def redacted(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Documents with the secrets in their text replaced by a mark; other columns stay."""
    spans = found.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.array_sort(F.collect_set(F.struct("start", "size"))).alias("found_spans")
    )

    @F.pandas_udf("string")
    def masked(text: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        def mask(text, starts, sizes):
            if text is None or starts is None:
                return text
            parts, at = [], 0
            for start, size in zip(starts, sizes):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, start + size)
            return "".join([*parts, text[at:]])

        return pd.Series([mask(*x) for x in zip(text, starts, sizes)], dtype=object)

    joined = docs.join(spans, docs["doc_id"] == spans["found_in"], "left")
    text = masked(docs["text"], spans["found_spans"]["start"], spans["found_spans"]["size"])
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))


def dictionary_file(tokenizer_dir: str | None = None) -> str:
    """The vocabulary whose whole words serve as the dictionary (folder by default: TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets in all documents, with a digest in place of the value; a document's source is its path."""
    docs = read_table(spark, data_dir, "documents").withColumn("path", F.col("source"))
    return secrets(docs, dictionary_file(tokenizer_dir)).select(
        "doc_id", "start", "size", F.sha2("value", 256).alias("value_sha256"), "probability"
    )
