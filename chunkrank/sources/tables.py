"""Explicit schemas and readers for the Parquet tables the jobs consume.

Reading with an explicit schema keeps jobs independent of schema inference and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINK_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WEB_LINKS = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("seen_at", T.TimestampType()),
])

WEB_NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
])

FILE_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("m", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("max_chunk", T.IntegerType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

FILE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "link_lines": LINK_LINES,
    "web_links": WEB_LINKS,
    "web_nodes": WEB_NODES,
    "file_uploads": FILE_UPLOADS,
    "file_requests": FILE_REQUESTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with an explicit schema when one is known."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)
