"""Declared schemas of the retail tables and of the form change log.

Every table is read under one of these schemas, so a report never depends
on what a file happens to contain. Money is DECIMAL(12,2) so that sums are
exact and do not depend on how rows are split across partitions.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
# Revenue sums: wide enough for any realistic chain, exact, independent of partitioning.
REVENUE = T.DecimalType(38, 2)

SALE = T.StructType(
    [
        T.StructField("store_number", T.LongType()),
        T.StructField("pid", T.LongType()),
        T.StructField("time_stamp", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

HAVE_DISCOUNT = T.StructType(
    [
        T.StructField("pid", T.LongType()),
        T.StructField("time_stamp", T.DateType()),
        T.StructField("dis_price", MONEY),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("pid", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("retail_price", MONEY),
    ]
)

ASSIGN_TO = T.StructType(
    [
        T.StructField("pid", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

CATEGORY = T.StructType([T.StructField("category_name", T.StringType())])

STORE = T.StructType(
    [
        T.StructField("store_number", T.LongType()),
        T.StructField("street_address", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("restaurant", T.BooleanType()),
        T.StructField("snack_bar", T.BooleanType()),
        T.StructField("time_limit", T.IntegerType()),
    ]
)

CITY = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.IntegerType()),
    ]
)

SALE_DATE = T.StructType([T.StructField("time_stamp", T.DateType())])

AD_CAMP = T.StructType([T.StructField("description", T.StringType())])

HAVE_CAMP = T.StructType(
    [
        T.StructField("description", T.StringType()),
        T.StructField("time_stamp", T.DateType()),
    ]
)

HOLIDAY = T.StructType(
    [
        T.StructField("time_stamp", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

# Raw submissions of the holiday and population edit forms, in submission order (seq).
CHANGE_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.StringType()),
    ]
)

# The eleven retail tables, in the order they are usually listed.
RETAIL_TABLES: dict[str, T.StructType] = {
    "sale": SALE,
    "have_discount": HAVE_DISCOUNT,
    "product": PRODUCT,
    "assign_to": ASSIGN_TO,
    "category": CATEGORY,
    "store": STORE,
    "city": CITY,
    "sale_date": SALE_DATE,
    "ad_camp": AD_CAMP,
    "have_camp": HAVE_CAMP,
    "holiday": HOLIDAY,
}

ALL_TABLES: dict[str, T.StructType] = {**RETAIL_TABLES, "change_requests": CHANGE_REQUESTS}

# Output of the yearly store revenue report once the state is attached (JSON export/import).
STORE_REVENUE_EXPORT = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("store_number", T.LongType()),
        T.StructField("street_address", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("sales_year", T.IntegerType()),
        T.StructField("revenue", REVENUE),
    ]
)
