"""An append-only link table keyed by ``link_id``.

Each merged batch is written as its own committed part (``batch=<id>``) and
contains only records whose ``link_id`` is not in the table yet, so merging
the same batch twice changes nothing and redelivered records are ignored.
Nothing already written is rewritten or shuffled, however large the batches are:
the keys of the table are read and compared with those of the batch where they lie.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The ids of a batch are sent to every task in shares of about so many.
SENT_IDS = 1_000_000

LINK_TABLE_SCHEMA = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("seen_at", T.TimestampType()),
])


class LinkTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """All merged records; an empty table when nothing was merged yet."""
        try:
            df = self.spark.read.parquet(self.path)
            return df.select(*[F.col(f.name).cast(f.dataType) for f in LINK_TABLE_SCHEMA.fields])
        except AnalysisException:
            return self.spark.createDataFrame([], LINK_TABLE_SCHEMA)

    def known(self, ids: DataFrame) -> DataFrame:
        """Those of ``ids(link_id)`` that the table has.

        Shares of ``ids`` are looked up one after another, so that no task ever holds more than one.
        """
        table = self.read().select("link_id")
        if table.isEmpty():
            return table
        shares = max(1, math.ceil(ids.count() / max(1, SENT_IDS)))
        found = []
        for k in range(shares):
            share = F.pmod(F.xxhash64("link_id"), F.lit(shares)) == k
            found.append(table.where(share).join(F.broadcast(ids.where(share)), "link_id", "left_semi"))
        return reduce(DataFrame.union, (f.checkpoint() for f in found) if shares > 1 else found)

    def merge(self, batch: DataFrame, batch_id: str) -> int:
        """Add the batch's records with unseen link_ids; returns how many were added.

        The delta is materialised once (checkpoint) so that its count and its
        write see the same rows; a batch whose records are all known writes nothing.
        """
        fresh = batch.select(*LINK_TABLE_SCHEMA.fieldNames()).dropDuplicates(["link_id"])
        new = fresh.join(self.known(batch.select("link_id")), "link_id", "left_anti").checkpoint(eager=True)
        n = new.count()
        if n:
            new.write.mode("errorifexists").parquet(f"{self.path}/batch={batch_id}-{uuid.uuid4().hex}")
        return n
