"""The prefix forest against exact search, with vectors made up for the test."""

import numpy as np

from cartflow.llm import prefix_forest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_recall_ties_and_odd_vectors(spark):
    matrix = np.random.default_rng(4).normal(size=(1500, 24)).astype(np.float32)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(matrix)]
    copy = matrix[0].tolist()
    odd = [(2000, copy, 1), (2001, copy, 1), (2001, copy, 1), (2002, None, 1), (2003, [0.0] * 24, 1), (2004, [float("nan")] * 24, 1),
           (2005, [None] + copy[1:], 1), (2006, [1.0, 2.0], 1), (None, copy, 1), (2007, [], 1)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = prefix_forest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    first = found[found.query_id == 0].sort_values("rank")
    assert first.vec_id.tolist()[:3] == [2000, 2001, 2001] and first.score.tolist()[:3] == [0.0] * 3
    assert set(found.vec_id) <= set(range(1500)) | {2000, 2001}
    hits = total = 0
    for query in range(100, 1500, 100):
        far = np.sqrt(((matrix.astype(float) - matrix[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.argsort(far, kind="stable") if i != query][:10]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own.score.is_monotonic_increasing
        hits, total = hits + len(set(best) & set(own.vec_id)), total + 10
    assert hits / total >= 0.9


def test_shorter_neighbours_are_found_among_others_as_long_as_the_query():
    draw = np.random.default_rng(3)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1)[:, None]

    queries = unit(draw.normal(size=(40, 24)))
    # Of each query, ten neighbours in its direction at 0.86 of its length, and forty a little farther that are as long.
    shorter = np.repeat(queries, 10, axis=0) * 0.86
    aside = draw.normal(size=(1600, 24))
    along = np.repeat(queries, 40, axis=0)
    aside = unit(aside - (aside * along).sum(axis=1)[:, None] * along)
    matrix = np.vstack([shorter, unit(along + 0.16 * aside)])
    forest = prefix_forest.PrefixForest(matrix, 1.0 + 1e-9, trees=96)
    found = 0
    for i, (query, strings) in enumerate(zip(queries, forest.hash(queries))):
        rows, far = forest.nearest(query, strings, 10, 0.05)
        found += len(set(rows[np.argsort(far, kind="stable")[:10]]) & set(range(10 * i, 10 * i + 10)))
    assert found / 400 >= 0.95


def test_without_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_forest.nearest_vectors(nothing, nothing).count() == 0
