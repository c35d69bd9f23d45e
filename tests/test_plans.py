"""Physical plans of the main jobs: pruned scans, partial top-k before the shuffle, no Python."""

import contextlib
import io

from termrank.plans import queries


def _explain(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _final(df):
    """The executed plan after adaptive re-planning, without the initial plan AQE also prints."""
    df.collect()
    return _explain(df).split("\n+- == Initial Plan ==")[0]


def test_top_terms_plan(spark, sf001):
    df = queries.top_terms(spark, sf001)
    formatted = _explain(df, "formatted")
    assert "ReadSchema: struct<category:string,review_text:string>" in formatted
    plan = _final(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Generate explode") == 1
    assert "EvalPython" not in plan


def test_many_labels_take_the_join_path(spark, sf001):
    from termrank.operators import joins

    limit = joins.BROADCAST_MAX_ROWS
    joins.BROADCAST_MAX_ROWS = 5
    try:
        df = queries.top_terms_by_product(spark, sf001)
    finally:
        joins.BROADCAST_MAX_ROWS = limit
    plan = _final(df)
    assert "Window [sum" not in plan
    assert plan.count("Generate explode") == 1


def test_trend_counts_only_selected_pairs(spark, sf001):
    df = queries.term_trend_by_month(spark, sf001)
    plan = _final(df)
    # The selected pairs are broadcast into a semi-join ahead of the count, so records are
    # reduced to selected pairs inside the tasks before any shuffle of their terms.
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
    semi_at = plan.index("LeftSemi")
    assert plan.count("Generate explode") == 1
    assert plan.index("Generate explode") > semi_at
    assert "EvalPython" not in plan


def test_reviewer_ranking_limits_before_the_shuffle(spark, sf001):
    plan = _final(queries.top_terms_by_reviewer(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # The text is tokenized once, into the written pair table. Its pairs meet the prolific
    # reviewers, by broadcast, before they are joined to the term totals.
    assert plan.count("Generate explode") == 0
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_score_summary_tokenizes_once(spark, sf001):
    # The text is tokenized once, into the written pair table; scoring both modes reads it.
    plan = _final(queries.score_summary_by_category(spark, sf001))
    assert plan.count("Generate explode") == 0
    assert "EvalPython" not in plan


def test_record_and_occurrence_counts_share_one_tokenization(spark, sf001):
    for query in (queries.global_term_totals, queries.stopword_hits):
        plan = _final(query(spark, sf001))
        assert plan.count("Generate explode") == 1
        assert "EvalPython" not in plan


def test_labels_are_counted_apart_and_once(spark, sf001):
    # The reviews are scanned for their text only; label sizes and N come from a written table.
    plan = _final(queries.top_terms(spark, sf001))
    assert plan.count("ReadSchema: struct<category:string,review_text:string>") == 1
    assert "ReadSchema: struct<category:string>" not in plan and "ReadSchema: struct<>" not in plan


def test_corpus_profile_tokenizes_once(spark, sf001):
    plan = _final(queries.corpus_stats_by_category(spark, sf001))
    assert plan.count("review_text:string>") == 1
    assert plan.count("Generate explode") == 1
    # Whether a review is empty is decided once for it, not once for each of its tokens.
    assert "array_except" not in plan[: plan.index("Generate explode")]
