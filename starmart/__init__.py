"""starmart: a Spark-native retail sales warehouse.

Turns landed order-line data into a validated star schema (customer, product,
place and calendar dimensions around a sales fact) and answers business
questions over it with DataFrame plans that Catalyst can optimise.

Layout:
    sources/    readers for the landed tables, the text landing job, the table store
    functions/  column expressions shared by the plans (money, dates, bands)
    operators/  reusable DataFrame building blocks (numbering, top-n, components, merge)
    plans/      the warehouse build, KPI, data-quality and change-feed jobs
    streaming/  Structured Streaming versions of the landing and change-feed jobs
    jobs        one function per query taking (spark, data_dir)
"""

__all__ = ["schema"]
