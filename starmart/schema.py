"""Declared schemas and column lists of the warehouse tables."""

from pyspark.sql import types as T

SALES = T.DecimalType(12, 2)
DISCOUNT = T.DecimalType(6, 4)
MONEY_SUM = T.DecimalType(22, 2)
RATIO = T.DecimalType(38, 4)

# Staging columns in landing order; every column is nullable.
STAGING_FIELDS = [
    ("row_id", T.LongType()),
    ("order_id", T.StringType()),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("ship_mode", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("postal_code", T.StringType()),
    ("region", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("product_name", T.StringType()),
    ("sales", SALES),
    ("quantity", T.IntegerType()),
    ("discount", DISCOUNT),
    ("profit", SALES),
]
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])
STAGING_COLUMNS = [n for n, _ in STAGING_FIELDS]
LINE_COLUMNS = STAGING_COLUMNS[1:]  # the 20 columns a change carries besides row_id

PLACE_COLUMNS = ["country", "state", "city", "postal_code", "region"]

FACT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "product_id", "geo_id",
    "sales", "quantity", "discount", "profit",
]

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("row_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in STAGING_FIELDS[1:]]
)
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

TEXT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Status values that cleaning assigns, in the order the rules apply.
KEPT = "kept"
CLEANING_STATUSES = ["null_row_id", "conflicting_row_id", "customer_conflict", "empty_postal_code", KEPT]

WAREHOUSE_TABLES = ["dim_customer", "dim_product", "dim_geo", "dim_date", "fact_sales"]
