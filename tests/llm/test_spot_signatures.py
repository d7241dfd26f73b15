import re

from pyspark.sql import functions as F

from authlens.llm.spot_signatures import ANCHORS, COMMON, fingerprint, likeness, spot_signatures

from .conftest import prose


def test_likeness_follows_the_common_share(spark):
    text = prose(1, 400)
    words = text.split()
    other = prose(2, 400)
    edits = [text, " ".join(words[:300] + other.split()[:100]), " ".join(words[:200] + other.split()[:200]), other]
    rows = spark.createDataFrame([(text, edit) for edit in edits], "a string, b string")
    sets = rows.select(spot_signatures(F.col("a")).alias("a"), spot_signatures(F.col("b")).alias("b"))
    found = [tuple(r) for r in sets.select("a", "b", likeness(F.col("a"), F.col("b"))).collect()]
    for a, b, score in found:
        assert score == len(set(a) & set(b)) / len(set(a) | set(b))
    assert [score for *_, score in found] == sorted((score for *_, score in found), reverse=True)
    assert found[0][2] == 1.0 and found[3][2] < 0.2 < found[2][2]


def test_signatures_equal_those_found_by_hand(spark):
    texts = ["x " * 30 + "the red house of the old Garden, wall", "Menu | Home | Contact | 12 | About", "of the", "wall", prose(3, 200)]
    words = {w.lower() for text in texts for w in re.findall(r"\w+", text)}
    hashes = {r.w: r.h for r in spark.createDataFrame([(w,) for w in words], "w string").select("w", F.hash("w").alias("h")).collect()}
    found = spark.createDataFrame(list(enumerate(texts)), "i long, t string").select("i", spot_signatures(F.col("t"))).collect()
    for i, signatures in found:
        own = [w.lower() for w in re.findall(r"\w+", texts[i])]
        content = [(w, at == 0 or own[at - 1] in COMMON or hashes[own[at - 1]] % ANCHORS == 0) for at, w in enumerate(own) if w not in COMMON]
        chains = [(w, content[at + 1][0] if at + 1 < len(content) else None) for at, (w, spot) in enumerate(content) if spot]
        expected = spark.createDataFrame(chains or [("", None)], "a string, b string").select(F.hash("a", "b")).distinct()
        assert signatures == sorted(r[0] for r in expected.collect())


def test_odd_texts(spark, odd_documents):
    sets = odd_documents.select("doc_id", "text", spot_signatures(F.col("text")).alias("s"))
    rows = sets.select("doc_id", "text", fingerprint(F.col("s")).alias("f"), likeness(F.col("s"), F.col("s")).alias("same")).collect()
    assert all(r.same == 1.0 for r in rows)
    assert {r.f for r in rows if r.doc_id in (2, 3, 4)} == {""}
    assert len({r.f for r in rows if r.text == rows[0].text}) == 1


def test_one_common_word_less_keeps_texts_alike(spark):
    text = " ".join(f"the red{i} house{i} garden{i} wall{i}" for i in range(10))
    edit = text.replace("the red9", "red9")
    rows = spark.createDataFrame([(text, edit)], "a string, b string").select(*(spot_signatures(F.col(c)).alias(c) for c in "ab"))
    assert rows.select(likeness(F.col("a"), F.col("b"))).first()[0] > 0.85
