"""Exact shard sizes, whole results and uniformity of the shuffle."""

from collections import Counter
from math import comb

import numpy as np

from termrank.llm.sharding import even, hypergeometric, sent_by, shuffle_into_shards


def matrix(rows, bins, seed):
    return np.stack([sent_by(i, rows, bins, seed) for i in range(len(rows))])


def test_matrix_keeps_both_margins():
    billions = np.array([10**9 + 7, 3, 0, 2 * 10**9])
    for rows, bins in (
        (np.array([5, 0, 90, 7]), np.array([30, 31, 41, 0])),
        (billions, even(int(billions.sum()), 7)),
        (even(3 * 10**12, 9), even(3 * 10**12, 50)),
    ):
        sent = matrix(rows, bins, 3)
        assert (sent.sum(1) == rows).all() and (sent.sum(0) == bins).all() and (sent >= 0).all()


def test_matrix_is_drawn_as_a_shuffle_would():
    """Every cell has the mean and variance of cards dealt from a shuffled pack."""
    rows, bins = np.array([6, 10, 4]), np.array([5, 15])
    cells = np.array([matrix(rows, bins, seed)[:, 0] for seed in range(4000)])
    assert np.allclose(cells.mean(0), rows * 5 / 20, atol=0.08)
    assert np.allclose(cells.var(0), rows * 5 / 20 * 15 / 20 * (20 - rows) / 19, atol=0.12)


def test_large_draws_follow_the_same_law():
    """Without numpy's own method, counts are as likely as they should be."""
    rng = np.random.default_rng(5)
    for good, bad, drawn in ((6, 9, 7), (9, 6, 3), (1, 30, 12), (4, 4, 8), (0, 5, 2), (12, 12, 12)):
        got = Counter(hypergeometric(rng, good, bad, drawn, most=0) for _ in range(6000))
        likely = {k: comb(good, k) * comb(bad, drawn - k) / comb(good + bad, drawn) for k in range(drawn + 1) if k <= good and drawn - k <= bad}
        assert got.keys() <= likely.keys() and all(abs(got[k] / 6000 - p) < 0.03 for k, p in likely.items())
    n = 4 * 10**12
    draws = np.array([hypergeometric(rng, n // 4, 3 * n // 4, n // 2) for _ in range(3000)]) - n / 8
    deviation = (n / 2 * 3 / 16 / 2) ** 0.5
    assert abs(draws.mean()) < 0.08 * deviation and abs(draws.std() / deviation - 1) < 0.06


def test_every_row_gets_one_slot_in_even_shards(spark):
    rows = [(i // 2 if i % 7 else None, "x" if i % 3 else None, "clash") for i in range(1003)] + [(1, "same", "c")] * 400
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    got = shuffle_into_shards(df, 8, block_rows=100).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(r[:2] for r in rows)
    shards = {}
    for r in got:
        shards.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(s) for s in shards.values()]
    assert sorted(shards) == list(range(8)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())


def test_places_are_uniform_over_seeds(spark):
    df = spark.range(12).coalesce(1)
    at = Counter()
    for seed in range(30):
        for r in shuffle_into_shards(df, 3, seed=seed, block_rows=5).collect():
            at[r["id"], r["shard"]] += 1
    assert all(1 <= at[i, s] <= 20 for i in range(12) for s in range(3))  # 10 expected, over 3 deviations


def test_fewer_rows_than_shards_and_none(spark):
    assert sorted(r["slot"] for r in shuffle_into_shards(spark.range(3), 8).collect()) == [0, 0, 0]
    assert shuffle_into_shards(spark.range(0), 8).collect() == []
