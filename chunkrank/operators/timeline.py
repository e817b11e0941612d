"""Order-dependent store semantics expressed as skew-safe scans.

Several questions about the store depend on command order: is a chunk new when
an upload arrives, which version of a path is live at a given time, what is a
path's next command.  All of them reduce to one primitive, *the maximum of a
value over the earlier rows of a group*, evaluated for every row.

A plain window partitioned by the group would put a hot group (a path
re-uploaded a million times, a chunk shared by a third of all files) into a
single task.  The scans here cut all rows, in order, into ranges of about equal
size (:func:`even_ranges`), so a hot group spans as many ranges as it needs, even
when all its rows are of the same hour.  One value per group and range is then
carried over to the later ranges of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkrank.session import checkpoint_root

# A key later than any real (time, id) key.
END_OF_TIME = 9_223_372_036_854_775_807


def key(ts: str, id_col: str, rank: Column | None = None) -> Column:
    """An orderable key ``(micros, [rank,] id)`` for commands."""
    parts = [F.unix_micros(F.col(ts)).alias("t")]
    if rank is not None:
        parts.append(rank.alias("r"))
    parts.append(F.col(id_col).cast("long").alias("i"))
    return F.struct(*parts)


def even_ranges(df: DataFrame, *order) -> DataFrame:
    """``df`` with ``range_no``: its rows in the given order, cut into ranges of about equal size.

    There are as many ranges as the session has shuffle partitions, or fewer where
    adaptive execution joins small ones.  Spark finds the cuts from a sample, so
    the ranges are written once and not computed anew.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()).checkpoint()


def previous_max(df: DataFrame, group_cols, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of the same group strictly before in ``order_col``.

    ``order_col`` must be unique within a group.  Null when there is no earlier row.
    """
    g = list(group_cols)
    ranged = even_ranges(df, *g, order_col)
    inside = Window.partitionBy(*g, "range_no").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_pm_in", F.max(value_col).over(inside))
    # Only groups that go on in a later range have anything to carry over.
    per_range = ranged.groupBy(*g, "range_no").agg(F.max(value_col).alias("_pm_b"))
    across = Window.partitionBy(*g).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    before = (per_range.select(*g, "range_no", F.max("_pm_b").over(across).alias("_pm_before"))
              .where(F.col("_pm_before").isNotNull()))
    return (scanned.join(before, g + ["range_no"], "left")
            .withColumn(out_col, F.greatest(F.col("_pm_before"), F.col("_pm_in")))
            .drop("_pm_in", "_pm_before", "range_no"))


def running_sums(df: DataFrame, order_col: str, values) -> DataFrame:
    """Inclusive running sums of the columns ``values`` in the order of a column without repeats."""
    ranged = even_ranges(df, order_col)
    per_range = ranged.groupBy("range_no").agg(*[F.sum(c).alias(f"_s_{c}") for c in values])
    across = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    offsets = per_range.select("range_no", *[F.coalesce(F.sum(f"_s_{c}").over(across), F.lit(0)).alias(f"_o_{c}") for c in values])
    inside = Window.partitionBy("range_no").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in df.columns if c not in values]
    return (ranged.select("range_no", *others, *[F.sum(c).over(inside).alias(c) for c in values])
            .join(F.broadcast(offsets), "range_no")
            .select(*others, *[(F.col(c) + F.col(f"_o_{c}")).cast("long").alias(c) for c in values]))


def with_next_version(versions: DataFrame, group_col: str = "path", ts: str = "uploaded_at",
                      id_col: str = "upload_id", rank: Column | None = None) -> DataFrame:
    """Add ``next_key``: the key of the next row of the same group (END_OF_TIME if none).

    Computed as a previous-max over the reversed order, so it is as skew-safe
    as :func:`previous_max`.
    """
    k = key(ts, id_col, rank)
    fields = ["t", "r", "i"] if rank is not None else ["t", "i"]
    neg = F.struct(*[(-k[f]).alias(f) for f in fields])
    df = previous_max(versions.withColumns({"_k": k, "_neg": neg}), [group_col], "_neg", "_neg", "_nn")
    nxt = F.when(F.col("_nn").isNull(),
                 F.struct(*[F.lit(END_OF_TIME).alias(f) for f in fields])
                 ).otherwise(F.struct(*[(-F.col("_nn")[f]).alias(f) for f in fields]))
    return df.withColumn("next_key", nxt).withColumnRenamed("_k", "key").drop("_neg", "_nn")


def new_chunks(chunks: DataFrame, versions: DataFrame) -> DataFrame:
    """Chunks that an upload must store when uploads apply in (uploaded_at, upload_id) order.

    ``chunks``: ``(upload_id, chunk_no, size, digest)`` of valid uploads;
    ``versions``: ``(upload_id, path, uploaded_at)`` of the same uploads.
    Before an upload U, the store holds the digests of every path's current
    version (U's own path's previous version included).  A chunk of U is new
    when its digest is not in that store and does not occur earlier in U.
    Version V holds its digests from its key to the key of its path's next
    version, so a digest is in the store before U exactly when some earlier
    occurrence's ``next_key`` is at or after U's key.
    """
    timed = with_next_version(versions.select("upload_id", "path", "uploaded_at"))
    firsts = (chunks.groupBy("upload_id", "digest")
              .agg(F.min("chunk_no").alias("chunk_no"), F.first("size").alias("size")))
    occ = firsts.join(timed.select("upload_id", "uploaded_at", "key", "next_key"), "upload_id")
    occ = previous_max(occ, ["digest"], "key", "next_key", "covered_until")
    is_new = F.col("covered_until").isNull() | (F.col("covered_until") < F.col("key"))
    return (occ.where(is_new)
            .select("upload_id", "chunk_no", "digest", "size", "uploaded_at", "key"))
