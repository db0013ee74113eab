from tickstream.llm.language_id import Parser, document_languages, identify, labelled_samples


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, folder).collect()
    judged = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out and r.lang_pred != "und" and langs[r.doc_id]]
    assert len(rows) == len(langs) and sum(judged) / len(judged) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog"), (2, None), (3, ""), (4, "123 !?"), (5, "The DOG " * 5000), (None, "der hund und die katze")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    samples = {"en": "the dog and the cat are here with the others", "de": "der hund und die katze sind hier mit den anderen"}
    found = {r.doc_id: r for r in identify(docs, samples, carried=["score"]).collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {1: "en", 2: "und", 3: "und", 4: "und", 5: "en", None: "de"}
    assert found[1].carried.score == 0.5 and found[2].score == 0
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    labelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert labelled_samples(labelled) == {}


def test_phrases_are_longest_matches():
    # The space after each text, which the sample lacks, is a phrase too.
    phrases, letters = Parser({"x": "abcabd"}).phrases(["abcabd", "abdabc", "zz"])
    assert phrases[0].tolist() == [2, 3, 3] and letters.tolist() == [6, 6, 2]
