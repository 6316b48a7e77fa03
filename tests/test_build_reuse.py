"""The stored warehouse build is reused while its input is unchanged, and rebuilt on request."""

import oracle
from starmart import jobs


def test_stored_build_is_reused_then_rebuilt(spark, sf001):
    first = jobs.warehouse(spark, sf001)
    jobs._BUILT.clear()  # as a new application would start: nothing in memory
    reused = jobs.warehouse(spark, sf001)
    assert reused.location == first.location
    assert not oracle.diff(reused.fact.collect(), first.fact.collect())
    rebuilt = jobs.warehouse(spark, sf001, rebuild=True)
    assert rebuilt.location != first.location
    assert not oracle.diff(rebuilt.dim_geo.collect(), first.dim_geo.collect())
    assert jobs.warehouse(spark, sf001) is rebuilt


def test_signature_follows_the_input_files(spark, sf001, scratch):
    copy = f"{scratch}/data"
    spark.read.parquet(f"{sf001}/order_lines.parquet").write.parquet(f"{copy}/order_lines.parquet")
    assert jobs.input_signature(spark, copy) != jobs.input_signature(spark, sf001)
    assert jobs.input_signature(spark, sf001) == jobs.input_signature(spark, sf001)
