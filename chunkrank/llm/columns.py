"""Small helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkrank.session import checkpoint_root


#: Arrow copies of a batch exist in Spark and in each Python worker; small ones leave an executor's memory to the work itself.
BATCH_BYTES = 8 << 20
#: Up to so many rows of two or three short columns are sent to every task; more are joined by a shuffle.
FEW_ROWS = 1_000_000


def map_batches(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``rows.mapInArrow`` on batches of about ``BATCH_BYTES``, for texts of any length."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.binary()).to_pylist()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a result once to the session's shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def few(rows: DataFrame) -> DataFrame:
    """``rows`` marked to be sent to every task if they are few."""
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows.hint("shuffle_hash")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a public tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as it is."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
