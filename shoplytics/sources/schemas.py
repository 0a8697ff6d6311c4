"""Declared schemas of the shop's tables and the ad-click topic."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw action log, one row per search, click, order or payment.
ACTION_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]

# The same log with real dates and times and id lists as arrays.
TYPED_ACTION_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.ArrayType(T.StringType())),
    T.StructField("order_product_ids", T.ArrayType(T.StringType())),
    T.StructField("pay_category_ids", T.ArrayType(T.StringType())),
    T.StructField("pay_product_ids", T.ArrayType(T.StringType())),
    T.StructField("city_id", T.LongType()),
])

USER_INFO_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCT_INFO_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITY_INFO_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

DIMENSION_SCHEMAS = {
    "user_info": USER_INFO_SCHEMA,
    "product_info": PRODUCT_INFO_SCHEMA,
    "city_info": CITY_INFO_SCHEMA,
}

# Records of the ad-click topic as the broker hands them over.
AD_RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# One decoded click.
CLICK_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
])

CLICK_COLUMNS = [f.name for f in CLICK_SCHEMA.fields]
