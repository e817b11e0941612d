"""Packs: the storage shards that new chunks are appended to.

Each upload's new chunks fill size-capped packs next-fit in chunk order
(``pack_no`` from 0 per upload).  Only sizes travel to the Python worker, which
packs the uploads of a task one after another, so many small ones cost no more
than a few large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkrank.functions import packing

PACK_CAPACITY = packing.PACK_CAPACITY
PACK_SCHEMA = "upload_id long, digest string, pack_no int, pack_offset long, size int"


def assign_packs(new: DataFrame, capacity: int = PACK_CAPACITY, also: tuple[str, ...] = ()) -> DataFrame:
    """``(upload_id, digest, pack_no, pack_offset, size)`` for new chunks ``(upload_id, chunk_no, digest, size)``.

    The columns of ``new`` named in ``also`` follow, so that they need not be joined again.
    """
    cap = int(capacity)

    def run(batches):
        return packing.pack_batches(batches, cap)

    schema = T.StructType([*T.StructType.fromDDL(PACK_SCHEMA), *(new.schema[c] for c in also)])
    return (new.select("upload_id", "chunk_no", "digest", F.col("size").cast("int").alias("size"), *also)
            .repartition("upload_id").sortWithinPartitions("upload_id", "chunk_no")
            .select("upload_id", "digest", "size", *also).mapInArrow(run, schema))


def current_packs(packs: DataFrame, new: DataFrame) -> DataFrame:
    """Each digest's current pack: the pack holding its latest pack row by upload order.

    ``new`` supplies the ``key`` (upload order) of each ``(upload_id, digest)``.
    """
    keyed = packs.join(new.select("upload_id", "digest", "key"), ["upload_id", "digest"])
    latest = keyed.groupBy("digest").agg(F.max(F.struct("key", "upload_id", "pack_no")).alias("l"))
    return latest.select("digest", F.col("l.upload_id").alias("upload_id"), F.col("l.pack_no").alias("pack_no"))


def pack_usage(packs: DataFrame, new: DataFrame, live_refs: DataFrame) -> DataFrame:
    """Per pack: chunks, bytes and live references; a pack with none is reclaimable.

    ``live_refs``: ``(digest, ref_count)`` over live files.
    """
    per_pack = packs.groupBy("upload_id", "pack_no").agg(
        F.count(F.lit(1)).alias("chunks"), F.sum("size").cast("long").alias("bytes"))
    current = current_packs(packs, new)
    refs = (current.join(live_refs.select("digest", "ref_count"), "digest")
            .groupBy("upload_id", "pack_no").agg(F.sum("ref_count").alias("ref_count")))
    out = per_pack.join(refs, ["upload_id", "pack_no"], "left")
    rc = F.coalesce(F.col("ref_count"), F.lit(0)).cast("long")
    return out.select("upload_id", "pack_no", "chunks", "bytes", rc.alias("ref_count"), (rc == 0).alias("reclaimable"))


def live_pack_count(packs: DataFrame, new: DataFrame, live_digests: DataFrame) -> DataFrame:
    """One row: packs holding the current pack row of at least one digest used by a live file."""
    current = current_packs(packs, new).join(live_digests.select("digest").distinct(), "digest", "left_semi")
    return current.select("upload_id", "pack_no").distinct().agg(F.count(F.lit(1)).alias("live_packs"))


def compaction_plan(packs: DataFrame, new: DataFrame, live_digests: DataFrame) -> DataFrame:
    """Per pack: stored bytes, bytes still live and dead bytes, most wasteful first in a report.

    A pack row is live when its pack is the digest's current pack and a live
    file uses the digest.  Packs are never compacted in place, so the dead
    fraction says how much rewriting a pack would reclaim.
    """
    current = current_packs(packs, new).join(live_digests.select("digest").distinct(), "digest", "left_semi")
    live_rows = packs.join(current.select("digest", "upload_id", "pack_no"), ["digest", "upload_id", "pack_no"],
                           "left_semi")
    live = live_rows.groupBy("upload_id", "pack_no").agg(F.sum("size").cast("long").alias("live_bytes"))
    total = packs.groupBy("upload_id", "pack_no").agg(F.sum("size").cast("long").alias("bytes"))
    out = total.join(live, ["upload_id", "pack_no"], "left").withColumn(
        "live_bytes", F.coalesce("live_bytes", F.lit(0)).cast("long"))
    dead = (F.col("bytes") - F.col("live_bytes")).cast("long")
    return out.select("upload_id", "pack_no", "bytes", "live_bytes", dead.alias("dead_bytes"),
                      (dead / F.col("bytes")).alias("dead_fraction"))
