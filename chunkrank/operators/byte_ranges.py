"""Byte ranges of stored files, without restoring the rest of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Files are divided into segments of so many bytes, by which ranges find the chunks they overlap.
SEGMENT_BYTES = 65_536


def segments(start: str, size: str) -> "F.Column":
    return F.expr(f"sequence({start} div {SEGMENT_BYTES}, ({start} + {size} - 1) div {SEGMENT_BYTES})")


def restore_ranges(ranges: DataFrame, recipes: DataFrame, chunk_bytes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``ranges`` with ``content``: the bytes of a file from ``start`` on, ``length`` of them or fewer where it ends first.

    ``ranges`` has ``range_id`` (unique), ``upload_id``, ``start`` (from 0) and
    ``length``; ``recipes`` has ``upload_id``, ``offset``, ``size`` and ``digest``, and
    ``chunk_bytes`` gives ``(digest, data)`` for the digests in a table.  Only
    chunks that overlap a range are read.  A range outside its file, or of no
    length, has empty content.
    """
    wanted = (ranges.where("length > 0").select("range_id", "upload_id", "start", "length")
              .withColumn("segment", F.explode(segments("start", "length"))))
    files = recipes.join(ranges.select("upload_id").distinct(), "upload_id", "left_semi")
    chunks = files.select("upload_id", "offset", "size", "digest").withColumn("segment", F.explode(segments("offset", "size")))
    # A chunk and a range may meet in several segments; the first of them counts.
    met = (wanted.join(chunks, ["upload_id", "segment"])
           .where(f"offset < start + length and offset + size > start and segment = greatest(start, offset) div {SEGMENT_BYTES}")
           .selectExpr("range_id", "digest", "offset", "greatest(start - offset, 0) as skipped",
                       "least(start + length, offset + size) - greatest(start, offset) as taken")).checkpoint()
    pieces = met.join(chunk_bytes(met).select("digest", "data"), "digest").selectExpr(
        "range_id", "offset", "substring(data, cast(skipped + 1 as int), cast(taken as int)) as data")
    found = pieces.groupBy("range_id").agg(F.expr("listagg(data) WITHIN GROUP (ORDER BY offset)").alias("content"))
    return ranges.join(found, "range_id", "left").withColumn("content", F.coalesce("content", F.lit(b"").cast("binary")))
