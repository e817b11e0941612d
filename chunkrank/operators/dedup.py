"""Deduplicating file store as DataFrame operators.

Data model (all keyed DataFrames, never driver-side maps):

* ``uploads``: ``(upload_id, path, content, m, q, max_chunk, uploaded_at)``,
  one row per upload command; a path is an exact string.
* ``chunks``: ``(upload_id, chunk_no, offset, size, digest[, data])``, the
  content-defined chunks of uploads; ``digest`` is the lower-case hex MD5 of
  the chunk bytes and is trusted as its identity (this is not safe against
  adversarial MD5 collisions).
* live files: per path, the latest valid upload by ``(uploaded_at, upload_id)``.

Hot keys (a log path re-uploaded very often, a chunk shared by a third of all
files) are handled by aggregating with map-side partial aggregation and by
joins on unique keys; no operator collects a path's or a digest's rows into
one task except where a single file's own chunk list is needed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkrank.functions import chunking
from chunkrank.session import arrow_batches_bounded

MAX_Q = 1 << 30
ORDER = ["uploaded_at", "upload_id"]


# ------------------------------------------------------------ commands

def rejection_reason() -> Column:
    """The first rule an upload command breaks, or null for a storable command."""
    m, q, mx = F.col("m"), F.col("q"), F.col("max_chunk")
    q_ok = (q >= 2) & (q <= F.lit(MAX_Q)) & (q.bitwiseAND(q - 1) == 0)
    return (F.when(F.col("content").isNull(), F.lit("null_content"))
            .when(m.isNull() | (m <= 0) | (F.pmod(m, F.lit(2)) != 0), F.lit("bad_m"))
            .when(q.isNull() | ~q_ok, F.lit("bad_q"))
            .when(mx.isNull() | (mx < m), F.lit("bad_max")))


def is_valid() -> Column:
    return rejection_reason().isNull()


def valid_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.where(is_valid())


def latest_versions(valid: DataFrame) -> DataFrame:
    """Per path: the latest valid upload id and time, the number of valid versions."""
    return (valid.groupBy("path")
            .agg(F.max(F.struct(*ORDER)).alias("latest"), F.count(F.lit(1)).alias("versions"))
            .select("path", F.col("latest.upload_id").alias("upload_id"),
                    F.col("latest.uploaded_at").alias("uploaded_at"), "versions"))


def _spread(df: DataFrame) -> DataFrame:
    """Give a small input (one Parquet file) enough partitions for the chunking tasks."""
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def chunk_schema(id_fields, with_data: bool, emit_params: bool = False) -> T.StructType:
    fields = list(id_fields) + [
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("digest", T.StringType()),
    ]
    if with_data:
        fields.append(T.StructField("data", T.BinaryType()))
    if emit_params:
        fields += [T.StructField("m", T.IntegerType()), T.StructField("q", T.IntegerType()),
                   T.StructField("max_chunk", T.IntegerType())]
    return T.StructType(fields)


def chunk_files(files: DataFrame, id_cols=("upload_id",), with_data: bool = False,
                params=None, emit_params: bool = False, spread: bool = True) -> DataFrame:
    """Cut every row's ``content`` into content-defined chunks with MD5 digests.

    Parameters come from the row's ``m, q, max_chunk`` columns, or from
    ``params``, a list of ``(m, q, max_chunk)`` applied to every row.  Rows with
    null content or invalid parameters yield nothing.
    """
    arrow_batches_bounded(files.sparkSession)
    id_cols = list(id_cols)
    cols = id_cols + ["content"] + ([] if params is not None else ["m", "q", "max_chunk"])
    src = files.select(*cols)
    if spread:
        src = _spread(src)
    id_fields = [src.schema[c] for c in id_cols]
    schema = chunk_schema(id_fields, with_data, emit_params)

    def run(batches):
        return chunking.chunk_batches(batches, id_cols, with_data, params, emit_params)

    return src.mapInArrow(run, schema)


def rolling_anchors(uploads: DataFrame) -> DataFrame:
    """``(upload_id, position)`` of every anchor of every valid upload."""
    arrow_batches_bounded(uploads.sparkSession)
    src = _spread(valid_uploads(uploads).select("upload_id", "content", "m", "q", "max_chunk"))
    schema = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("position", T.LongType())])

    def run(batches):
        return chunking.anchor_batches(batches, ["upload_id"])

    return src.mapInArrow(run, schema)


def count_distinct_by(df: DataFrame, keys, col: str, alias: str) -> DataFrame:
    """``keys + [alias]``: distinct non-null values of ``col`` per key.

    The distinct pairs are formed first (shuffled on key and value), then
    counted per key with map-side partial counts, so one hot key's values are
    spread over many tasks instead of meeting in one.
    """
    keys = list(keys)
    pairs = df.where(F.col(col).isNotNull()).select(*keys, col).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def chunk_ref_counts(live_chunks: DataFrame) -> DataFrame:
    """References per digest over live files' chunk lists, and how many live files use it."""
    refs = live_chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("ref_count"), F.first("size").alias("size"))
    files = count_distinct_by(live_chunks, ["digest"], "upload_id", "n_files")
    return refs.join(files, "digest")


def store_totals(catalog: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row: files, logical/unique chunks and bytes, and their ratio.

    ``catalog`` has one row per live file (empty files included); ``recipes``
    one row per live chunk.  Computed as a single aggregation over the union of
    per-file and per-digest rows, so no join of one-row results is needed.
    """
    per_digest = (recipes.groupBy("digest")
                  .agg(F.count(F.lit(1)).alias("refs"), F.first("size").cast("long").alias("size")))
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    rows = per_digest.select(zero.alias("f"), F.col("refs").alias("lc"),
                             (F.col("refs") * F.col("size")).alias("lb"),
                             one.alias("uc"), F.col("size").alias("ub"))
    rows = rows.unionByName(catalog.select(one.alias("f"), zero.alias("lc"), zero.alias("lb"),
                                           zero.alias("uc"), zero.alias("ub")))
    totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(a) for c, a in
                        [("f", "files"), ("lc", "logical_chunks"), ("uc", "unique_chunks"),
                         ("lb", "logical_bytes"), ("ub", "unique_bytes")]])
    return totals.withColumn("ratio", ratio(F.col("logical_bytes"), F.col("unique_bytes")))


def ratio(logical: Column, unique: Column) -> Column:
    """logical / unique rounded half up to 2 places, in exact integer arithmetic; null when unique is 0.

    ``floor((200 * logical + unique) / (2 * unique)) / 100``; the remainder is
    taken off first, so that the decimal quotient is whole and never rounded.
    """
    num = (F.lit(200).cast("long") * logical.cast("long") + unique.cast("long")).cast("decimal(38,0)")
    den = (F.lit(2).cast("long") * unique.cast("long")).cast("decimal(38,0)")
    return F.when(unique != 0, ((num - num % den) / den).cast("long").cast("double") / F.lit(100.0))


def restore(recipes: DataFrame, chunk_store: DataFrame, key: str = "path") -> DataFrame:
    """Concatenate each file's chunk bytes in chunk order: ``(key, content)``.

    ``recipes`` has ``key, chunk_no, digest``; ``chunk_store`` has ``digest, data``.
    One group holds exactly one file's chunks.
    """
    pieces = recipes.join(chunk_store.select("digest", "data"), "digest")
    return pieces.groupBy(key).agg(
        F.expr("listagg(data) WITHIN GROUP (ORDER BY chunk_no)").alias("content"))


def cut_out(contents: DataFrame, wanted: DataFrame, keys) -> DataFrame:
    """The bytes of stretches of contents: ``wanted`` without its keys, and ``data``.

    ``contents`` has ``keys`` and ``content``; ``wanted`` has ``keys``, ``offset``,
    ``size`` and whatever names a stretch.  Equal keys are copies of one content,
    of which one is used.  Each content travels once, whatever number of
    stretches it gives; the list of them is no longer than the content.
    """
    keys = list(keys)
    names = [c for c in wanted.columns if c not in keys]
    lists = wanted.groupBy(*keys).agg(F.collect_list(F.struct(*names)).alias("_wanted"))
    rows = contents.select(*keys, "content").join(lists, keys).dropDuplicates(keys)
    # Listed first and cut after that: a lambda over the list would copy the whole content for each stretch.
    listed = rows.select("content", F.explode("_wanted").alias("w"))
    data = F.substring("content", (F.col("w.offset") + 1).cast("int"), F.col("w.size").cast("int"))
    return listed.select(*[F.col("w")[c].alias(c) for c in names], data.alias("data"))


class Uploads:
    """Upload commands read once, without moving file bytes to deduplicate them.

    Redelivered commands repeat the whole row.  Validity, size and content MD5
    are computed in the scan, so only metadata is shuffled to keep one row per
    upload_id; chunking runs on the scanned rows where they are, and chunk
    rows (small) are deduplicated by ``(upload_id, chunk_no)``.  Bytes travel
    only into the digest-keyed chunk store.
    """

    def __init__(self, raw: DataFrame):
        self.raw = raw
        self._chunks = None
        self._store = None

    @cached_property
    def meta(self) -> DataFrame:
        """One row per upload_id: path, parameters, time, size, content MD5 and rejection reason."""
        # Materialised once: every report derives validity, versions and sizes from it.
        return (self.raw.select("upload_id", "path", "m", "q", "max_chunk", "uploaded_at",
                                F.length("content").cast("long").alias("size"),
                                F.md5("content").alias("content_md5"),
                                rejection_reason().alias("reason"))
                .dropDuplicates(["upload_id"]).checkpoint(eager=True))

    @property
    def valid(self) -> DataFrame:
        return self.meta.where(F.col("reason").isNull()).drop("reason")

    @property
    def latest(self) -> DataFrame:
        """Per path: latest valid upload ``(path, upload_id, uploaded_at, versions)``."""
        return latest_versions(self.valid)

    @property
    def live(self) -> DataFrame:
        """Metadata of the live version of every path."""
        return self.valid.join(self.latest.select("upload_id"), "upload_id", "left_semi")

    def chunk_rows(self, with_data: bool = False, rows: DataFrame | None = None) -> DataFrame:
        """Chunks of valid scanned rows; copies of a redelivered upload appear once per copy."""
        src = self.raw if rows is None else rows
        return chunk_files(src.where(is_valid()).select("upload_id", "content", "m", "q", "max_chunk"),
                           with_data=with_data)

    def chunks(self, rows: DataFrame | None = None) -> DataFrame:
        """``(upload_id, chunk_no, offset, size, digest)``: one row per chunk of every valid upload.

        Materialised (checkpointed) once per table, since reports use the
        chunk list several times and recomputing it would rerun the chunking.
        """
        if rows is not None:
            return self.chunk_rows(rows=rows).dropDuplicates(["upload_id", "chunk_no"]).checkpoint(eager=True)
        if self._chunks is None:
            self._chunks = self.chunk_rows().dropDuplicates(["upload_id", "chunk_no"]).checkpoint(eager=True)
        return self._chunks

    def chunk_store(self, digests: DataFrame | None = None) -> DataFrame:
        """``(digest, size, data)``: one copy of the bytes of every digest of valid uploads, or of ``digests(digest)``.

        The chunk list says where each digest occurs; one occurrence is cut out
        of its file, so files are not chunked again and only the files that own
        a digest are read for it.  The store of all uploads is materialised
        once, since a sequence of ingests draws on it repeatedly.
        """
        if digests is None and self._store is not None:
            return self._store
        chunks = self.chunks() if digests is None else self.chunks().join(digests.select("digest").distinct(), "digest", "left_semi")
        owners = (chunks.groupBy("digest").agg(F.min(F.struct("upload_id", "offset", "size")).alias("o"))
                  .select("digest", "o.upload_id", "o.offset", "o.size"))
        found = cut_out(self.raw.where(is_valid()), owners, ["upload_id"]).select("digest", "size", "data")
        if digests is None:
            found = self._store = found.checkpoint(eager=True)
        return found

    def with_meta(self, chunks: DataFrame) -> DataFrame:
        """Chunks with ``path`` and ``uploaded_at`` of their upload."""
        return chunks.join(self.meta.select("upload_id", "path", "uploaded_at"), "upload_id")

    def live_chunks(self) -> DataFrame:
        """Chunks of live files, with ``path`` and ``uploaded_at``."""
        live = self.latest.select("upload_id", "path", "uploaded_at")
        return self.chunks().join(live, "upload_id")
