"""Rank and graph-state sinks and sources.

* Rank text: ``id<TAB>rank`` lines in ascending numeric id across all output
  files (a range-partitioned global sort, so part files concatenate in order).
* Graph state: ``(id, rank, neighbors)`` rows in Parquet, read back with an
  explicit schema.

Writers always target a new folder; nothing is written under an input path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAPH_STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("neighbors", T.ArrayType(T.LongType())),
])

RANK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("rank", T.DoubleType()),
])


def write_ranks_text(ranks: DataFrame, path: str) -> None:
    """Write ``id<TAB>rank`` lines sorted by ascending id; the rank text reads back exactly."""
    line = F.concat_ws("\t", F.col("id").cast("string"), F.col("rank").cast("string")).alias("value")
    ranks.orderBy("id").select(line).write.mode("errorifexists").text(path)


def read_ranks_text(spark: SparkSession, path: str) -> DataFrame:
    """Read rank text back as ``(id, rank, position)``; position is the 1-based line number.

    Part files are read whole (each is one sorted partition written above) and
    numbered by part; per-part line counts give each part's starting offset.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file"), "value"))
    lines = files.select(
        "file",
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"))
    lines = lines.where(F.col("line") != "")
    counts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    parts = F.split("line", "\t")
    return (lines.join(F.broadcast(offsets), "file")
            .select(F.get(parts, 0).cast("long").alias("id"),
                    F.get(parts, 1).cast("double").alias("rank"),
                    (F.col("offset") + F.col("pos") + 1).alias("position")))


def save_graph_state(state: DataFrame, path: str) -> None:
    """Write ``(id, rank, neighbors)`` to a new Parquet folder."""
    state.select("id", "rank", "neighbors").write.mode("errorifexists").parquet(path)


def load_graph_state(spark: SparkSession, path: str) -> DataFrame:
    """Read graph state written by :func:`save_graph_state` with its explicit schema."""
    return spark.read.schema(GRAPH_STATE_SCHEMA).parquet(path)
