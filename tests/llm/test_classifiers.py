"""Held-out accuracy of the trained models on made-up texts, and their results for odd ones."""

import random

from pyspark.sql import functions as F

from authlens.llm.language import fit_languages, identify, label_words, train_languages, viterbi
from authlens.llm.quality import quality_score, train_quality
from authlens.llm.sampling import sample_by_label
from authlens.llm.toxicity import toxicity_score, train_toxicity

from .conftest import SCHEMA, prose


def labelled(spark, text, count=600):
    rows = [(i, text(i), None, None, None, i % 3 == 0) for i in range(count)]
    return spark.createDataFrame(rows, SCHEMA + ", marked boolean").repartition(4).cache()


def accuracy(docs, score):
    rows = docs.where("doc_id % 4 = 0").select("marked", score.alias("score")).collect()
    return sum((r.score >= 0.5) == r.marked for r in rows) / len(rows)


def training(docs):
    return docs.where("doc_id % 4 != 0").select("doc_id", F.col("marked").cast("int").alias("label"))


def test_languages_and_spans(spark, odd_documents):
    rows = [(i, prose(i, 40, lang), lang, None, None) for i in range(100) for lang in ("en", "de") if i % 2 == (lang == "de")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train_languages(docs, docs.where("doc_id < 60").selectExpr("doc_id", "lang AS label"))
    found = identify(docs.where("doc_id >= 60"), model).collect()
    assert all(r.language.lang == r.lang and r.language.score > 0.9 for r in found)
    english, german = prose(500, 60), prose(501, 30, "de")
    row = identify(spark.createDataFrame([(english + " " + german,)], "text string"), model).first().language
    assert row.lang == "en" and [s.lang for s in row.spans] == ["en", "de"]
    assert abs(row.spans[1].start - len(english)) < 30 and row.spans[1].end <= len(english) + 1 + len(german)
    odd = {r.doc_id: r.language for r in identify(odd_documents, model).collect()}
    assert all((odd[i].lang, odd[i].score, odd[i].spans) == ("und", 0.0, []) for i in (2, 3, 4, 5))
    assert odd[7].lang in ("en", "de") and odd[7].score == 0.0  # letters, but in scripts that the model doesn't know
    assert identify(odd_documents.limit(0), model).count() == 0
    empty = train_languages(docs.limit(0), docs.limit(0).selectExpr("doc_id", "lang AS label"))
    assert {r.language.lang for r in identify(docs, empty).collect()} == {"und"}


def test_skipping_the_word_by_word_pass_changes_nothing():
    import numpy as np

    pick = np.random.default_rng(5)
    lengths = pick.integers(0, 30, 200)
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    scores = pick.normal(0, 2, (firsts[-1], 3))
    for penalty in (3.0, 12.0):
        found = label_words(scores, firsts, penalty)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b > a:
                best, own = viterbi(scores[a:b], penalty), found[a:b]
                total = lambda path: scores[a:b][np.arange(b - a), path].sum() - penalty * (np.diff(path) != 0).sum()
                assert abs(total(best) - total(own)) < 1e-6


def test_quality(spark, odd_documents):
    docs = labelled(spark, lambda i: prose(i, 60) if i % 3 == 0 else " ".join(w.upper() + "!!" for w in prose(i, 60).split()))
    model = train_quality(docs, training(docs))
    assert accuracy(docs, quality_score(F.col("text"), model)) > 0.95
    scores = [r[0] for r in odd_documents.select(quality_score(F.col("text"), model)).collect()]
    assert len(scores) == odd_documents.count() and all(0 <= x <= 1 for x in scores)
    none = train_quality(docs, training(docs).limit(0))
    assert docs.select(quality_score(F.col("text"), none)).distinct().count() == 1


def test_toxicity(spark, odd_documents):
    insults = ["blockhead", "nitwit", "dunce"]

    def text(i):
        words = prose(i, 80).split()
        if i % 3 == 0:
            for at in random.Random(i).sample(range(80), 3):
                words[at] = random.Random(i + at).choice(insults)
        return " ".join(words)

    docs = labelled(spark, text)
    languages = train_languages(docs, docs.selectExpr("doc_id", "'en' AS label"))
    model = train_toxicity(docs, training(docs), languages)
    assert accuracy(docs, toxicity_score(F.col("text"), model)) > 0.95
    scores = [r[0] for r in odd_documents.select(toxicity_score(F.col("text"), model)).collect()]
    assert len(scores) == odd_documents.count() and all(0 <= x <= 1 for x in scores)
    none = train_toxicity(docs, training(docs).limit(0), languages)
    assert docs.select(toxicity_score(F.col("text"), none)).distinct().count() == 1


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    rows = [(i, prose(i, 20), "en") for i in range(600)] + [(1000, "Το σπίτι είναι κοντά στη θάλασσα", "el")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    model = train_languages(docs, docs, 20)
    assert model.languages == ["el", "en"]
    assert sample_by_label(docs, docs, 20).groupBy("label").count().orderBy("label").collect() == [("el", 1), ("en", 20)]


def test_toxicity_learns_from_every_labelled_document(spark):
    """One insult occurs only in the thousand documents that come last by hash. All texts are made up."""
    last = {r.id for r in spark.range(8000).orderBy(F.xxhash64(F.lit(42), "id").desc()).limit(1000).collect()}

    def text(i, insult):
        return f"{prose(i, 6)} {insult} {prose(i + 1, 6)}"

    rows = [(i, text(i, ("clodpole" if i in last else "nitwit") if i % 3 == 0 else "stone"), int(i % 3 == 0)) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    languages = fit_languages(docs.selectExpr("text", "'en' AS label"))
    score = toxicity_score(F.col("text"), train_toxicity(docs, docs.select("doc_id", "label"), languages))
    fresh = [(text(i, word), word) for i in range(9000, 9100) for word in ("clodpole", "nitwit", "garden")]
    found = spark.createDataFrame(fresh, "text string, word string").select("word", (score >= 0.5).alias("toxic"))
    shares = {r.word: r.share for r in found.groupBy("word").agg(F.avg(F.col("toxic").cast("int")).alias("share")).collect()}
    assert shares["clodpole"] > 0.95 and shares["nitwit"] > 0.95 and shares["garden"] < 0.05


def test_a_language_model_of_all_texts_equals_that_of_a_sample_with_all(spark):
    rows = [(i, prose(i, 20, lang), lang) for i, lang in enumerate(["en", "de", "en"] * 20)] + [(99, "123", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    whole, sampled = fit_languages(docs), train_languages(docs, docs)
    assert whole.languages == sampled.languages == ["de", "en", "fr"]
    assert (whole.scores == sampled.scores).all() and (whole.written == sampled.written).all()
