"""Invariants of the RFM scores: within range, monotone in their measure, near-quintile sized."""

from collections import Counter

from starmart import jobs


def test_rfm_scores_are_monotone_and_balanced(spark, sf001):
    df = jobs.customer_rfm_segments(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    rows = df.collect()
    assert rows and len({r["customer_id"] for r in rows}) == len(rows)
    for measure, score, better_high in (("orders", "f_score", True), ("total_sales", "m_score", True),
                                        ("recency_days", "r_score", False)):
        pairs = sorted((r[measure], r[score]) for r in rows if r[measure] is not None)
        scores = [s for _, s in pairs]
        assert all(1 <= s <= 5 for s in scores)
        ordered = scores if better_high else scores[::-1]
        assert ordered == sorted(ordered), measure
    counts = Counter(r["m_score"] for r in rows if r["m_score"] is not None)
    n = sum(counts.values())
    assert all(abs(c - n / 5) <= 0.05 * n for c in counts.values()), counts
