"""Plan shapes that matter at scale: pushed filters, bounded top-n, no Python rows, no cartesian products."""

from starmart import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_and_range_push_to_the_scan(spark, sf001):
    lookup = plan(jobs.order_line_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,SO-2015-000000000)]" in lookup
    period = jobs.orders_in_period(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in period and "order_year" in period


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    for name in ("top_products_per_category", "top_customers_per_region", "segment_leaders"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "WindowGroupLimit" in text, name


def test_reports_stay_in_the_jvm(spark, sf001):
    names = ["line_counts", "discount_buckets", "monthly_growth", "order_gaps", "same_city_customer_pairs",
             "above_average_customers", "audit_warehouse", "region_scorecard", "customer_profile",
             "primary_key_violations", "apply_line_changes", "land_order_lines"]
    for name in names:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
