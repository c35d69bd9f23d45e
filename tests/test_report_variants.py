"""Full-precision report lines read back to their scores; sampled rankings against the full one."""

from termrank.plans import queries

from .conftest import rows


def test_sampling_everything_gives_the_full_ranking(spark, sf001):
    full = queries.top_terms(spark, sf001)
    assert rows(queries.sampled_top_terms(spark, sf001, fraction=1.0)) == rows(full)


def test_sampled_ranking_is_repeatable_and_close_to_the_full_one(spark, sf001):
    first = queries.sampled_top_terms(spark, sf001, fraction=0.5, seed=3)
    # The same seed over the same input gives the same sample, so a re-executed task or a
    # rerun of the query reproduces the ranking.
    assert rows(first) == rows(queries.sampled_top_terms(spark, sf001, fraction=0.5, seed=3))
    sampled, full = {}, {}
    for r in first.collect():
        sampled.setdefault(r.category, set()).add(r.term)
    for r in queries.top_terms(spark, sf001).collect():
        full.setdefault(r.category, set()).add(r.term)
    sizes = {r.category: r.docs for r in queries.category_totals(spark, sf001).collect()}
    large = [c for c in full if sizes[c] >= 200 and c in sampled]
    assert large
    overlap = [len(sampled[c] & full[c]) / len(full[c]) for c in large]
    # Half of the records recover most of each large category's selected terms.
    assert sum(overlap) / len(overlap) >= 0.5
