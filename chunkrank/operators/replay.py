"""Store state over the command history, computed with set operations.

Commands apply in order of the key ``(time, r, id)`` with ``r = 0`` for uploads
and ``1`` for requests (uploads first at equal times, then lower id).  A valid
upload makes its version of the path live until the path's next upload or
delete.  From these version intervals every "state after command k" question
becomes a sum of deltas:

* a file is +1 at its version's start and -1 at its end (same for its size
  and chunk count);
* a digest is alive while any live version holds it.  Occurrences of one
  digest merge into islands; an island starts at an occurrence that no
  earlier occurrence still covers (exactly the chunks the store must store
  anew) and ends at the first end point that no other occurrence outlives.

Both island tests are :func:`chunkrank.operators.timeline.previous_max`
scans, and the final running totals are a two-level running sum, so no hot
path or hot digest is ever scanned by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkrank.operators import timeline as TL

UPLOAD, REQUEST = 0, 1


def commands(valid: DataFrame, requests: DataFrame | None = None, actions=("delete",)) -> DataFrame:
    """Commands ``(path, at, r, id, kind, upload_id)``: valid uploads and requests with the given actions."""
    ups = valid.select("path", F.col("uploaded_at").alias("at"), F.lit(UPLOAD).alias("r"),
                       F.col("upload_id").alias("id"), F.lit("upload").alias("kind"), "upload_id")
    if requests is None:
        return ups
    reqs = (requests.where(F.col("action").isin(*actions))
            .select("path", F.col("requested_at").alias("at"), F.lit(REQUEST).alias("r"),
                    F.col("request_id").alias("id"), F.col("action").alias("kind"),
                    F.lit(None).cast("long").alias("upload_id")))
    return ups.unionByName(reqs)


def versions(cmds: DataFrame) -> DataFrame:
    """Upload commands with ``key`` and ``next_key`` (the path's next upload or delete)."""
    changing = cmds.where(F.col("kind").isin("upload", "delete"))
    timed = TL.with_next_version(changing, group_col="path", ts="at", id_col="id", rank=F.col("r"))
    return timed.where(F.col("kind") == "upload")


def _is_end(key_col: str) -> Column:
    return F.col(key_col)["t"] == F.lit(TL.END_OF_TIME)


def digest_islands(occurrences: DataFrame) -> DataFrame:
    """Deltas of alive digests: ``(event_key, d_chunks, d_bytes)``.

    ``occurrences``: one row per ``(digest, version)`` with ``key``,
    ``next_key`` and ``size``.  +1 at an island start, -1 at an island end.
    """
    occ = occurrences.select("digest", "size", F.struct(F.col("key").alias("k"), F.lit(0).alias("p")).alias("ord"),
                             F.col("next_key").alias("value"))
    probes = (occurrences.where(~_is_end("next_key"))
              .select("digest", "size", F.struct(F.col("next_key").alias("k"), F.lit(1).alias("p")).alias("ord"),
                      F.lit(None).cast(occurrences.schema["next_key"].dataType).alias("value")))
    scanned = TL.previous_max(occ.unionByName(probes), ["digest"], "ord", "value", "pm")
    start = (F.col("ord.p") == 0) & (F.col("pm").isNull() | (F.col("pm") < F.col("ord.k")))
    death = (F.col("ord.p") == 1) & (F.col("pm") == F.col("ord.k"))
    sign = F.when(start, F.lit(1)).when(death, F.lit(-1))
    return (scanned.withColumn("sign", sign).where(F.col("sign").isNotNull())
            .select(F.col("ord.k").alias("event_key"), F.col("sign").cast("long").alias("d_chunks"),
                    (F.col("sign") * F.col("size")).cast("long").alias("d_bytes")))


def version_deltas(timed: DataFrame) -> DataFrame:
    """Deltas of live files, logical chunks and bytes: ``(event_key, d_files, d_lchunks, d_lbytes)``.

    ``timed``: versions with ``key, next_key, size, n_chunks``.
    """
    plus = timed.select(F.col("key").alias("event_key"), F.lit(1).cast("long").alias("d_files"),
                        F.col("n_chunks").cast("long").alias("d_lchunks"), F.col("size").cast("long").alias("d_lbytes"))
    minus = (timed.where(~_is_end("next_key"))
             .select(F.col("next_key").alias("event_key"), F.lit(-1).cast("long").alias("d_files"),
                     (-F.col("n_chunks")).cast("long").alias("d_lchunks"), (-F.col("size")).cast("long").alias("d_lbytes")))
    return plus.unionByName(minus)


def running_totals(deltas: DataFrame, order_col: str, value_cols) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order, one row per distinct order value."""
    per_key = deltas.groupBy(order_col).agg(*[F.sum(c).alias(c) for c in value_cols])
    return TL.running_sums(per_key, order_col, value_cols)
