"""Declared schemas of the raw inputs and readers that enforce them.

Every job reads its input through :func:`read_table`, which applies the
declared schema instead of inferring one.  With a fixed schema the Parquet
reader never has to open file footers to merge schemas, projections and
filters still reach the scan (``ReadSchema`` / ``PushedFilters``), and a
file whose columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("server", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

TEXT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SORT_RECORDS = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("rec_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


SORT_RUNS = _columns(run_id=T.LongType(), input_records=T.LongType(), input_checksum=T.LongType())

SORTED_LINES = _columns(
    line_id=T.LongType(),
    run_id=T.LongType(),
    file_name=T.StringType(),
    line_no=T.LongType(),
    rec_id=T.LongType(),
    rec_key=T.StringType(),
    payload=T.StringType(),
)

LINEITEM = _columns(
    l_orderkey=T.LongType(),
    l_partkey=T.LongType(),
    l_suppkey=T.LongType(),
    l_linenumber=T.IntegerType(),
    l_quantity=T.DoubleType(),
    l_extendedprice=T.DoubleType(),
    l_discount=T.DoubleType(),
)

ORDERS = _columns(o_orderkey=T.LongType(), o_custkey=T.LongType(), o_orderdate=T.TimestampNTZType())
CUSTOMER = _columns(c_custkey=T.LongType(), c_name=T.StringType(), c_nationkey=T.IntegerType())
NATION = _columns(n_nationkey=T.IntegerType(), n_name=T.StringType(), n_regionkey=T.IntegerType())
REGION = _columns(r_regionkey=T.IntegerType(), r_name=T.StringType())
PART = _columns(p_partkey=T.LongType(), p_name=T.StringType())
EVENTS = _columns(event_id=T.LongType(), ts=T.TimestampNTZType(), user_id=T.LongType(), event_type=T.StringType())

EVENT_PROPERTIES = _columns(event_id=T.LongType(), event_type=T.StringType(), props=T.StringType())

SCHEMAS = {
    "access_log": ACCESS_LOG,
    "web_pages": WEB_PAGES,
    "text_files": TEXT_FILES,
    "sort_records": SORT_RECORDS,
    "sort_runs": SORT_RUNS,
    "sorted_lines": SORTED_LINES,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "nation": NATION,
    "region": REGION,
    "part": PART,
    "events": EVENTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    A Parquet row group is the smallest unit a scan can split.  For tables
    stored as a few large row groups, the session setting
    ``millrace.scan.partitions`` asks for rows to be spread over that many
    tasks after the scan.  Without it, tables are read as they are stored.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    spread = spark.conf.get("millrace.scan.partitions", None)
    return df.repartition(int(spread)) if spread else df


def access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_log")


def web_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_pages")


def text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_files")


def sort_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sort_records")


def event_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and JSON properties of the events."""
    return spark.read.schema(EVENT_PROPERTIES).parquet(table_path(base_dir, "events"))
