"""Graph search against brute force: recall, exact scores, ties and odd vectors."""

import numpy as np

from termrank.llm.neighbours import nearest, prune, usable


def test_recall_scores_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[300:700] = vectors[5]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] + [1.0] * 23), (9004, []), (None, [1.0] * 24), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), most=10, shard_rows=400).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(got) == list(range(0, 1500, 20))
    wide, hits = vectors.astype(np.float64), 0
    for q, found in got.items():
        scores = wide @ wide[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        assert sorted(found) == list(range(1, 11)) and q not in {v for v, _ in found.values()}
        assert all(abs(s - scores[v]) < 1e-9 for v, s in found.values())
        hits += len(set(best) & {v for v, _ in found.values()})
    assert hits >= 0.95 * 10 * len(got)


def test_few_vectors_return_all_others_and_none_nothing(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, -1.0])], "vec_id long, embedding array<float>")
    got = nearest(df, df.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nearest(df.limit(0), df).collect() == []
    alone = df.where("vec_id = 0")
    assert nearest(alone.union(alone), alone).collect() == []


def test_very_long_and_short_vectors_cost_no_neighbours(spark):
    """Lengths over twelve orders of magnitude, one vector thousands of times as long as most."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(2000, 16))
    vectors[40] *= 3000
    vectors[100:140] *= 10.0 ** rng.uniform(-6, 6, (40, 1))
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), shard_rows=500).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    wide, hits = vectors.astype(np.float64), 0
    for q, got in found.items():
        scores = wide @ wide[q]
        scores[q] = -np.inf
        hits += len(got & set(np.argsort(-scores)[:20].tolist()))
    assert len(found) == 100 and hits >= 0.95 * 20 * len(found)


def test_pruning_keeps_what_no_nearer_kept_neighbour_covers():
    """Against the rule applied to one node at a time, with ties, repeats, gaps and the node itself."""
    points = np.random.default_rng(3).integers(0, 6, (60, 3)).astype(np.float32)
    table = ((points[:, None] - points) ** 2).sum(axis=2)
    candidates = np.random.default_rng(4).integers(-1, 60, (60, 40))
    candidates[7] = -1
    for slack, degree in ((1.0, 5), (1.2, 5), (1.2, 40)):
        got = prune(table, np.arange(60), candidates, slack, degree)
        for node, row in enumerate(candidates):
            kept = []
            for c in sorted({*row.tolist()} - {-1, node}, key=lambda c: (table[node, c], c)):
                if all(slack**2 * table[k, c] > table[node, c] for k in kept):
                    kept.append(c)
            kept = kept[:degree]
            assert got[node].tolist() == kept + [-1] * (degree - len(kept))


def test_repeats_are_dropped_once(spark, capsys):
    """Later steps read the written rows instead of dropping repeats anew."""
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, [0.0, 1.0]), (4, None)], "vec_id long, embedding array<float>")
    rows = usable(df)
    assert sorted(r["vec_id"] for r in rows.collect()) == [1, 3]
    rows.explain()
    assert "Aggregate" not in capsys.readouterr().out
