import numpy as np

from authlens.llm.neighbours import build_index, search


def test_search_finds_what_brute_force_finds(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(900, 12)).astype("float32")
    vectors[100:400] = vectors[100]  # a vector with very many copies
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, []), (2100, [0.0] * 12), (2150, [None] + [1.0] * 11), (2200, [float("nan")] + [1.0] * 11)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    found = search(build_index(table), table.where("vec_id % 50 = 0")).collect()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        near = exact @ exact[query]
        near[query] = -9
        if 100 <= query < 400:
            near[100:400] = np.where(np.arange(100, 400) == query, -9, 1.0)  # equal vectors are equally near
        best = np.lexsort((np.arange(900), -near))[:5]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(score - near[vec_id]) < 1e-9 for _, vec_id, score in own)
        hits += len(set(best.tolist()) & {vec_id for _, vec_id, _ in own})
    assert hits >= 0.9 * 5 * 18 and len(found) == 5 * 18


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    rows = search(build_index(few), few.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 2), (2, 1)]
    assert search(build_index(few.limit(0)), few.limit(0)).count() == 0


def test_ties_among_many_vectors_of_one_direction_go_to_the_smallest_ids(spark):
    pick = np.random.default_rng(3)
    one = pick.normal(size=8)
    rows = [(i, (one * 2.0 ** (i - 100)).tolist()) for i in range(200)]  # exactly equal cosines
    rows += [(200 + i, v.tolist()) for i, v in enumerate(pick.normal(size=(100, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(build_index(table), table.where("vec_id in (0, 77, 199)"), beam=40).collect()
    nearest = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 77, 199)}
    assert nearest == {0: [1, 2, 3, 4, 5], 77: [0, 1, 2, 3, 4], 199: [0, 1, 2, 3, 4]}
