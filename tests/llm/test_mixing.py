import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from authlens.llm.mixing import mix, mixed_texts


def shares(sizes, weights, budget, most):
    """Share the budget by weight, fix sources above their cap there, and share the rest again."""
    caps, fixed = {s: most * n for s, n in sizes.items()}, {}
    while True:
        left = budget - sum(fixed.values())
        open_ = {s: weights[s] for s in sizes if s not in fixed}
        given = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: caps[s] for s in given if given[s] > caps[s]}
        if not over:
            return fixed | given
        fixed |= over


def test_sources_get_their_targets(spark):
    pick = random.Random(4)
    rows = [(i, "w " * pick.choice([1, 5, 30, 200]), pick.choice(["a", "b", "c", "d", None, "hot", "hot", "hot"])) for i in range(400)]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    expected = shares(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = defaultdict(int)
    for row in found:
        assert sum(row.mix.served) <= 2 * row.mix["size"]
        assert row.mix.target == pytest.approx(expected[row.source])
        taken[row.source] += sum(row.mix.served)
    assert all(abs(taken[s] - expected[s]) < 1.001 for s in sizes)
    again = mix(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string").repartition(5)).collect()
    assert {r.doc_id: r.mix.served for r in found} == {r.doc_id: r.mix.served for r in again}


def test_texts_follow_the_mix(spark):
    rows = [(1, "a  b\nc d ", "x"), (2, "e f", "x"), (3, "g h", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixed_texts(docs, weights={"x": 1.0}, budget_share=0.5, max_passes=1).collect()
    words = [w for row in found for w in row.text.split()]
    assert len(words) == 4 and "g" not in words  # half of eight words, all from the only named source
    whole = {r[0]: r[1] for r in rows}
    assert all(whole[row.doc_id].startswith(row.text) for row in found)


def test_odd_documents(odd_documents):
    found = mix(odd_documents).collect()
    assert len(found) == odd_documents.count() and all(row._key == "kept" for row in found)
    assert all(row.mix["size"] == 0 and sum(row.mix.served) == 0 for row in found if not (row.text or "").strip())
    assert mixed_texts(odd_documents).columns == odd_documents.columns
    assert mixed_texts(odd_documents).where("mix <> 'kept' OR served <> 'kept' OR size <> 'kept'").count() == 0
    assert mixed_texts(odd_documents).where(F.length("text") == 0).count() == 0
    assert mix(odd_documents.limit(0)).count() == 0
