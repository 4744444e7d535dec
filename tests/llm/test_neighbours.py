import numpy as np

from tillroll.llm.neighbours import nearest_neighbours, usable_vectors


def test_recall_against_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((900, 16))
    matrix[500:560] = matrix[500]  # equal vectors: ties go to the smaller id
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16), (5, matrix[5].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)] + odd, "vec_id long, embedding array<double>")
    vectors = usable_vectors(table)
    found = nearest_neighbours(vectors, vectors.where("id % 20 = 0"), k=10, shard_rows=400, width=80).toPandas()
    hits = 0
    for query in range(0, 900, 20):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        wanted = np.lexsort((np.arange(900), -scores.round(9)))[:10]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and (np.diff(own.score) <= 1e-12).all()
        assert np.allclose(own.score, matrix[own.vec_id] @ matrix[query])
        hits += len(set(wanted) & set(own.vec_id))
    assert hits >= 0.95 * 10 * 45


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>")
    vectors = usable_vectors(table)
    found = nearest_neighbours(vectors, vectors.where("id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, 3), (0, 20), (20, 3), (20, 0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
