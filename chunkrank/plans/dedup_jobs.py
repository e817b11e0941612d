"""File-store jobs and reports over the upload and request command tables.

Every public function takes ``(spark, folder)`` where ``folder`` holds
``file_uploads`` and ``file_requests`` (and ``documents``/``pages`` for the
corpus reports).  Shared conventions:

* commands sharing an id are redeliveries and count once;
* an upload is valid when content is present, ``m`` is even and positive,
  ``q`` is a power of two in 2..2^30 and ``max_chunk >= m``;
* live files: per exact path, the latest valid upload by ``(uploaded_at, upload_id)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkrank.operators import dedup as D
from chunkrank.operators import packs as P
from chunkrank.operators import timeline as TL
from chunkrank.session import measured_broadcasts, scratch_path
from chunkrank.sources.tables import read_table

# Uploads before this instant form the "existing store" in the incremental reports.
STORE_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
# Largest number of distinct chunking parameter sets compared in one report.
SETS_AT_ONCE = 64


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_uploads")


def _corpus(spark: SparkSession, folder: str) -> D.Uploads:
    return D.Uploads(_raw(spark, folder))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_requests").dropDuplicates(["request_id"])


# ------------------------------------------------------------ reading and validation

def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per upload command with its size and content MD5 (null for null content)."""
    return _corpus(spark, folder).meta.select("upload_id", "path", "size", "content_md5")


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Upload commands that cannot be stored, with the first rule each breaks, written to quarantine."""
    bad = _corpus(spark, folder).meta.where(F.col("reason").isNotNull()).select("upload_id", "path", "reason")
    out = scratch_path(spark, "upload-quarantine")
    bad.write.parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


def request_rejections(requests: DataFrame, valid: DataFrame) -> DataFrame:
    """Requests with an unknown action, or for a path no valid upload ever used."""
    known = valid.select("path").distinct().withColumn("_known", F.lit(True))
    tagged = requests.join(known, "path", "left")
    reason = (F.when(~F.col("action").isin("download", "delete"), F.lit("unknown_action"))
              .when(F.col("_known").isNull(), F.lit("unknown_path")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("request_id", "action", "path", "reason"))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Download/delete commands quarantined for an unknown action or path."""
    bad = request_rejections(_requests(spark, folder), _corpus(spark, folder).valid)
    out = scratch_path(spark, "request-quarantine")
    bad.write.parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


# ------------------------------------------------------------ chunking

def rolling_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Anchor positions (window hash 0 mod q) of every valid upload."""
    return D.rolling_anchors(_raw(spark, folder)).dropDuplicates(["upload_id", "position"])


def chunk_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Content-defined chunk offsets and sizes of every valid upload."""
    return _corpus(spark, folder).chunks().select("upload_id", "chunk_no", "offset", "size")


def split_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes of every chunk of every valid upload."""
    corpus = _corpus(spark, folder)
    wanted = corpus.chunks().select("upload_id", F.col("upload_id").alias("id"), "chunk_no", "offset", "size")
    return (D.cut_out(corpus.raw.where(D.is_valid()), wanted, ["upload_id"])
            .select(F.col("id").alias("upload_id"), "chunk_no", "offset", "data"))


def chunk_digests(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 identity of every chunk of every valid upload."""
    return _corpus(spark, folder).chunks().select("upload_id", "chunk_no", "size", "digest")


def unique_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """One stored copy per digest over all valid uploads, owned by its first occurrence."""
    corpus = _corpus(spark, folder)
    chunks = corpus.with_meta(corpus.chunks())
    first = F.min(F.struct("uploaded_at", "upload_id", "chunk_no")).alias("first")
    owners = chunks.groupBy("digest").agg(first, F.count(F.lit(1)).alias("occurrences"), F.first("size").alias("size"))
    store = corpus.chunk_store().select("digest", "data")
    return (owners.join(store, "digest")
            .select("digest", "size", "data", F.col("first.upload_id").alias("first_upload_id"),
                    F.col("first.chunk_no").alias("first_chunk_no"), "occurrences"))


def approx_distinct_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct digests (0.5% standard error) and the exact chunk count."""
    chunks = _corpus(spark, folder).chunks()
    return chunks.agg(F.approx_count_distinct("digest", rsd=0.005).cast("long").alias("distinct_chunks_estimate"),
                      F.count(F.lit(1)).alias("total_chunks"))


# ------------------------------------------------------------ live store

def replace_reuploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per path: its latest valid version, number of valid versions and current size."""
    corpus = _corpus(spark, folder)
    sizes = corpus.valid.select("upload_id", "size")
    return corpus.latest.join(sizes, "upload_id").select("path", "upload_id", "uploaded_at", "versions", "size")


def file_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered chunk recipe of every live file."""
    return _corpus(spark, folder).live_chunks().select("path", "upload_id", "chunk_no", "offset", "size", "digest")


def chunk_ref_counts(spark: SparkSession, folder: str) -> DataFrame:
    """References and using files per digest over the live files."""
    return D.chunk_ref_counts(_corpus(spark, folder).live_chunks()).select("digest", "ref_count", "n_files")


def top_shared_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 digests referenced most often by live files."""
    refs = D.chunk_ref_counts(_corpus(spark, folder).live_chunks())
    top = refs.orderBy(F.col("ref_count").desc(), F.col("digest").asc()).limit(50)
    w = Window.orderBy(F.col("ref_count").desc(), F.col("digest").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "digest",
                      F.col("size").cast("int").alias("size"), "ref_count", "n_files")


def collect_garbage(spark: SparkSession, folder: str) -> DataFrame:
    """Digests stored by some valid upload that no live file references any more."""
    corpus = _corpus(spark, folder)
    all_chunks = corpus.with_meta(corpus.chunks())
    live_digests = all_chunks.join(corpus.latest.select("upload_id"), "upload_id", "left_semi").select("digest")
    dead = all_chunks.join(live_digests, "digest", "left_anti")
    last = dead.groupBy("digest").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("l"),
                                      F.first("size").alias("size"))
    return last.select("digest", "size", F.col("l.upload_id").alias("last_upload_id"))


def chunk_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Live chunk sizes in power-of-two buckets: logical chunks, distinct digests, bytes."""
    live = _corpus(spark, folder).live_chunks()
    bucket = (F.length(F.bin(F.col("size").cast("long"))) - 1).cast("int")
    sized = live.withColumn("bucket", bucket)
    logical = sized.groupBy("bucket").agg(F.count(F.lit(1)).alias("logical_chunks"),
                                          F.sum("size").cast("long").alias("logical_bytes"))
    distinct = D.count_distinct_by(sized, ["bucket"], "digest", "unique_chunks")
    return logical.join(distinct, "bucket").select("bucket", "logical_chunks", "unique_chunks", "logical_bytes")


def _catalog(corpus: D.Uploads, live_chunks: DataFrame) -> DataFrame:
    """One row per live path: upload id, size and chunk count (empty files included)."""
    live = corpus.live.select("path", "upload_id", "size")
    counts = live_chunks.groupBy("upload_id").agg(F.count(F.lit(1)).cast("int").alias("n_chunks"))
    return (live.join(counts, "upload_id", "left")
            .select("path", "upload_id", "size", F.coalesce("n_chunks", F.lit(0)).cast("int").alias("n_chunks")))


def _packs(corpus: D.Uploads, chunks: DataFrame):
    new = TL.new_chunks(chunks, corpus.valid.select("upload_id", "path", "uploaded_at"))
    new = new.checkpoint(eager=True)
    return P.assign_packs(new), new


def assign_packs(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload's new chunks placed next-fit into 1 MiB packs, in upload order."""
    corpus = _corpus(spark, folder)
    packs, _ = _packs(corpus, corpus.chunks())
    return packs


def pack_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Live references per pack; packs without any are reclaimable."""
    corpus = _corpus(spark, folder)
    chunks = corpus.chunks()
    packs, new = _packs(corpus, chunks)
    live = chunks.join(corpus.latest.select("upload_id"), "upload_id", "left_semi")
    return P.pack_usage(packs, new, D.chunk_ref_counts(live))


def pack_compaction_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per pack after all uploads: bytes stored, still live and dead, to choose packs worth rewriting."""
    corpus = _corpus(spark, folder)
    chunks = corpus.chunks()
    packs, new = _packs(corpus, chunks)
    live = chunks.join(corpus.latest.select("upload_id"), "upload_id", "left_semi")
    return P.compaction_plan(packs, new, live)


def dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Store totals after all uploads, with live packs and the deduplication ratio."""
    corpus = _corpus(spark, folder)
    chunks = corpus.chunks()
    live = chunks.join(corpus.latest.select("upload_id"), "upload_id", "left_semi")
    totals = D.store_totals(_catalog(corpus, live), live)
    packs, new = _packs(corpus, chunks)
    live_packs = P.live_pack_count(packs, new, live).first()[0]
    return totals.select("files", "logical_chunks", "unique_chunks", "logical_bytes", "unique_bytes",
                         F.lit(live_packs).cast("long").alias("live_packs"), "ratio")


# ------------------------------------------------------------ store lifecycle

def classify_new_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """For uploads after the cutoff arriving at the store built before it: which chunks are new."""
    corpus = _corpus(spark, folder)
    chunks = corpus.with_meta(corpus.chunks()).checkpoint(eager=True)
    before = corpus.valid.where(F.col("uploaded_at") < F.lit(STORE_CUTOFF))
    store_ids = D.latest_versions(before).select("upload_id")
    store_digests = chunks.join(store_ids, "upload_id", "left_semi").select("digest").distinct()
    batch = chunks.where(F.col("uploaded_at") >= F.lit(STORE_CUTOFF))
    first = (batch.groupBy("digest")
             .agg(F.min(F.struct("uploaded_at", "upload_id", "chunk_no")).alias("f"))
             .join(store_digests, "digest", "left_anti")
             .select("digest", F.col("f.upload_id").alias("f_upload"), F.col("f.chunk_no").alias("f_chunk")))
    joined = batch.join(first, "digest", "left")
    is_new = (F.col("f_upload") == F.col("upload_id")) & (F.col("f_chunk") == F.col("chunk_no"))
    return joined.select("upload_id", "chunk_no", "digest", F.coalesce(is_new, F.lit(False)).alias("is_new"))


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store built from the first two weeks, saved, then the rest ingested into the saved store.

    Returns per digest used by a live file: size and references; equal to one batch ingest.
    """
    from chunkrank.operators import store as S
    raw = _raw(spark, folder)
    base = scratch_path(spark, "incremental-store")
    first = S.ingest(S.empty_store(spark), raw.where(F.col("uploaded_at") < F.lit(STORE_CUTOFF)))
    S.save_store(first, f"{base}/v1")
    saved = S.load_store(spark, f"{base}/v1")
    merged = S.ingest(saved, raw.where(F.col("uploaded_at") >= F.lit(STORE_CUTOFF)))
    S.save_store(merged, f"{base}/v2")
    final = S.load_store(spark, f"{base}/v2")
    refs = final.recipes.groupBy("digest").agg(F.count(F.lit(1)).alias("ref_count"))
    return final.chunks.join(refs, "digest").select("digest", "size", "ref_count")


def save_and_load_store(spark: SparkSession, folder: str) -> DataFrame:
    """Save the store after all uploads to a new folder, reload it, and compare table by table."""
    from chunkrank.operators import store as S
    store = S.ingest(S.empty_store(spark), _raw(spark, folder))
    base = scratch_path(spark, "saved-store")
    saved = {name: df.checkpoint(eager=True) for name, df in store.tables().items()}
    store = S.Store(*saved.values())
    S.save_store(store, base)
    loaded = S.load_store(spark, base)
    missing = S.load_store(spark, f"{base}-missing")
    if any(not df.isEmpty() for df in missing.tables().values()):
        raise AssertionError("a missing store must load as empty tables")
    rows = []
    for name in ("catalog", "recipes", "unique_chunks", "packs"):
        df = loaded.tables()[name]
        rows.append((name, df.count(), S.multiset_equal(df, S.conform(saved[name], S.TABLES[name]))))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("content_hash_equal", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def _requested(requests: DataFrame, action: str) -> DataFrame:
    return requests.where(F.col("action") == action).select("path").distinct()


def _restored(corpus: D.Uploads, files: DataFrame) -> DataFrame:
    """``(path, content, size, content_md5)`` rebuilt from stored chunks for ``files(path, upload_id)``."""
    recipes = corpus.chunks().join(files.select("upload_id"), "upload_id", "left_semi")
    store = corpus.chunk_store(recipes)
    rebuilt = D.restore(recipes.select("upload_id", "chunk_no", "digest"), store, key="upload_id")
    content = F.coalesce(F.col("content"), F.lit(b"").cast("binary"))
    return (files.join(rebuilt, "upload_id", "left").select("path", content.alias("content"))
            .select("path", "content", F.length("content").cast("long").alias("size"),
                    F.md5("content").alias("content_md5")))


def restore_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild requested files byte for byte from recipes and stored chunks; misses are reported."""
    corpus = _corpus(spark, folder)
    wanted = _requested(_requests(spark, folder), "download")
    catalog = corpus.latest.select("path", "upload_id")
    base = scratch_path(spark, "restore")
    wanted.join(catalog, "path", "left_anti").write.parquet(f"{base}/not_stored")
    return _restored(corpus, catalog.join(wanted, "path", "left_semi"))


def restore_identity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every live file restored from its unique chunks and compared with its uploaded bytes."""
    corpus = _corpus(spark, folder)
    live = corpus.live.select("path", "upload_id", "size", "content_md5")
    restored = _restored(corpus, live.select("path", "upload_id")).select(
        "path", F.col("content_md5").alias("restored_md5"))
    return (live.join(restored, "path", "left")
            .select("path", "upload_id", "size", "content_md5", "restored_md5")
            .withColumn("ok", F.coalesce(F.col("content_md5") == F.col("restored_md5"), F.lit(False))))


def write_restored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Restored files written under an output folder by path; unsafe or colliding names are reported."""
    from chunkrank.sources import files as FS
    corpus = _corpus(spark, folder)
    wanted = _requested(_requests(spark, folder), "download")
    catalog = corpus.latest.select("path", "upload_id")
    restored = _restored(corpus, catalog.join(wanted, "path", "left_semi"))
    base = scratch_path(spark, "restored-files")
    accepted, rejected = FS.safe_names(restored)
    accepted = accepted.checkpoint(eager=True)
    rejected.write.parquet(f"{base}/rejected")
    back = FS.read_back(FS.write_files(accepted, f"{base}/files"), f"{base}/files")
    return accepted.select("path", "name").join(back, "name").select("path", "size", "content_md5")


def delete_files(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining files after deleting requested paths, with chunks shared with other remaining files."""
    corpus = _corpus(spark, folder)
    gone = _requested(_requests(spark, folder), "delete")
    remaining = corpus.latest.select("path", "upload_id").join(gone, "path", "left_anti")
    chunks = corpus.chunks().join(remaining, "upload_id").checkpoint(eager=True)
    users = D.count_distinct_by(chunks, ["digest"], "upload_id", "users")
    per_file = (chunks.join(users, "digest").groupBy("upload_id")
                .agg(F.count(F.lit(1)).cast("int").alias("n_chunks"),
                     F.sum(F.when(F.col("users") > 1, 1).otherwise(0)).cast("int").alias("shared_chunks")))
    return (remaining.join(per_file, "upload_id", "left")
            .select("path", "upload_id", F.coalesce("n_chunks", F.lit(0)).alias("n_chunks"),
                    F.coalesce("shared_chunks", F.lit(0)).alias("shared_chunks")))


# ------------------------------------------------------------ similarity and savings

def exact_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of live paths whose contents are byte-identical (same MD5)."""
    live = _corpus(spark, folder).live.select("path", "content_md5", "size")
    return (live.groupBy("content_md5")
            .agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("n_paths"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("n_paths") >= 2))


def _digest_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(path, digest)`` of live files, materialised for the several passes over it."""
    return _corpus(spark, folder).live_chunks().select("path", "digest").distinct().checkpoint(eager=True)


def near_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of live files whose distinct-digest sets have Jaccard similarity at least 0.5 (exact)."""
    from chunkrank.operators import similarity as SIM
    return SIM.similar_pairs(_digest_sets(spark, folder), 0.5)


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate near-duplicate pairs by MinHash signatures with LSH banding."""
    from chunkrank.operators import similarity as SIM
    return SIM.minhash_pairs(_digest_sets(spark, folder), threshold=0.5)


def path_version_savings(spark: SparkSession, folder: str) -> DataFrame:
    """For paths with several valid versions: bytes over all versions against their distinct chunks."""
    corpus = _corpus(spark, folder)
    versions = corpus.valid.groupBy("path").agg(F.count(F.lit(1)).alias("versions"),
                                                F.sum("size").cast("long").alias("logical_bytes"))
    multi = versions.where(F.col("versions") >= 2)
    chunks = corpus.with_meta(corpus.chunks()).join(multi.select("path"), "path", "left_semi")
    unique = (chunks.groupBy("path", "digest").agg(F.first("size").alias("size"))
              .groupBy("path").agg(F.sum("size").cast("long").alias("unique_bytes")))
    out = multi.join(unique, "path", "left").withColumn("unique_bytes", F.coalesce("unique_bytes", F.lit(0)))
    return out.select("path", "versions", "logical_bytes", "unique_bytes",
                      D.ratio(F.col("logical_bytes"), F.col("unique_bytes")).alias("ratio"))


def directory_storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level directory: live files, logical bytes and the unique bytes it owns."""
    corpus = _corpus(spark, folder)
    directory = F.substring_index(F.col("path"), "/", 1)
    files = (corpus.live.withColumn("directory", directory).groupBy("directory")
             .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("long").alias("logical_bytes")))
    owners = (corpus.live_chunks().groupBy("digest")
              .agg(F.min(F.struct("uploaded_at", "upload_id", "chunk_no", "path")).alias("o"),
                   F.first("size").alias("size"))
              .withColumn("directory", F.substring_index(F.col("o.path"), "/", 1))
              .groupBy("directory").agg(F.sum("size").cast("long").alias("owned_bytes")))
    return (files.join(owners, "directory", "left")
            .select("directory", "files", "logical_bytes", F.coalesce("owned_bytes", F.lit(0)).alias("owned_bytes")))


def enclosing_folders(text: str) -> "F.Column":
    """All folders that a path or folder in the column ``text`` lies in, outermost first; a folder ends with '/'."""
    parts = f"split({text}, '/', -1)"
    return F.expr(f"transform(slice({parts}, 1, size({parts}) - 1), (part, i) -> "
                  f"concat(array_join(slice({parts}, 1, i + 1), '/'), '/'))")


def folder_delete_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder at any depth: live files, their bytes, and the stored bytes that deleting it would free.

    A chunk is freed with every folder that holds all of its users.  Those are
    the folders that both the first and the last of its users' paths lie in, so
    one aggregation over the chunks finds them, however many files share one.
    """
    corpus = _corpus(spark, folder)
    users = (corpus.live_chunks().groupBy("digest")
             .agg(F.min("path").alias("first"), F.max("path").alias("last"), F.first("size").alias("size")))
    shared = F.filter(enclosing_folders("first"), lambda f: F.startswith("last", f))
    freed = users.select(F.get(F.reverse(shared), 0).alias("inner"), F.lit(0).alias("files"),
                         F.lit(0).alias("logical"), F.col("size").alias("freed"))
    held = corpus.live.select(F.get(F.reverse(enclosing_folders("path")), 0).alias("inner"), F.lit(1).alias("files"),
                              F.col("size").alias("logical"), F.lit(0).alias("freed"))
    sums = [F.sum(c).cast("long").alias(c) for c in ("files", "logical", "freed")]
    innermost = held.union(freed).where("inner IS NOT NULL").groupBy("inner").agg(*sums)
    return (innermost.withColumn("folder", F.explode(enclosing_folders("inner"))).groupBy("folder").agg(*sums)
            .select("folder", "files", F.col("logical").alias("logical_bytes"), F.col("freed").alias("freed_bytes")))


def dedup_ratio_by_params(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplication every distinct valid parameter set would achieve over the live files.

    Sets are taken ``SETS_AT_ONCE`` at a time, however many there are: a block
    of them travels to the chunking tasks, and its totals are added to a table.
    Valid scanned rows are cut where they are; no file bytes are shuffled.
    """
    corpus = _corpus(spark, folder)
    sets = corpus.valid.select("m", "q", "max_chunk").distinct().orderBy("m", "q", "max_chunk").collect()
    rows = _raw(spark, folder).where(D.is_valid()).select("upload_id", "content")
    live_ids = corpus.latest.select("upload_id")
    schema = "m int, q int, max_chunk int, chunks long, unique_chunks long, logical_bytes long, unique_bytes long"
    if not sets:
        return spark.createDataFrame([], schema + ", ratio double")
    totals = scratch_path(spark, "ratio-by-params")
    for begin in range(0, len(sets), SETS_AT_ONCE):
        block = [tuple(r) for r in sets[begin:begin + SETS_AT_ONCE]]
        chunks = (D.chunk_files(rows, params=block, emit_params=True)
                  .dropDuplicates(["upload_id", "m", "q", "max_chunk", "chunk_no"]).join(live_ids, "upload_id", "left_semi"))
        per_digest = chunks.groupBy("m", "q", "max_chunk", "digest").agg(
            F.count(F.lit(1)).alias("c"), F.first("size").cast("long").alias("s"))
        found = per_digest.groupBy("m", "q", "max_chunk").agg(
            F.sum("c").alias("chunks"), F.count(F.lit(1)).alias("unique_chunks"),
            F.sum(F.col("c") * F.col("s")).alias("logical_bytes"), F.sum("s").alias("unique_bytes"))
        block_sets = spark.createDataFrame(block, "m int, q int, max_chunk int")
        (block_sets.join(found, ["m", "q", "max_chunk"], "left").na.fill(0)
         .select(*[F.expr(f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}") for c in schema.split(", ")])
         .write.mode("append").parquet(totals))
    return spark.read.schema(schema).parquet(totals).withColumn("ratio", D.ratio(F.col("logical_bytes"), F.col("unique_bytes")))


# ------------------------------------------------------------ corpora

def documents_chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplication totals of the document corpus cut with window 16, modulus 64, maximum 256."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.encode("text", "UTF-8").alias("content"))
    chunks = D.chunk_files(docs, id_cols=("doc_id",), params=[(16, 64, 256)])
    per_digest = chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("c"), F.first("size").cast("long").alias("s"))
    totals = per_digest.agg(F.sum("c").cast("long").alias("chunks"), F.count(F.lit(1)).alias("unique_chunks"),
                            F.sum(F.col("c") * F.col("s")).cast("long").alias("logical_bytes"),
                            F.sum("s").cast("long").alias("unique_bytes"))
    return totals.withColumn("ratio", D.ratio(F.col("logical_bytes"), F.col("unique_bytes")))


def url_host() -> "F.Column":
    """Host of ``url``: text between '://' and the next '/', ':' or end, lower-cased; null without '://'."""
    host = F.regexp_extract(F.col("url"), r"://([^/:]*)", 1)
    return F.when(F.instr(F.col("url"), "://") > 0, F.lower(host))


def pages_html_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-host deduplication of raw HTML cut with window 32, modulus 128, maximum 1024."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", url_host().alias("host"), F.encode("html", "UTF-8").alias("content"))
    per_page = pages.select("page_id", "host", F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("n"))
    chunks = D.chunk_files(pages, id_cols=("host",), params=[(32, 128, 1024)])
    unique = (chunks.groupBy("host", "digest").agg(F.first("size").cast("long").alias("s"))
              .groupBy("host").agg(F.sum("s").cast("long").alias("unique_bytes")))
    base = per_page.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.sum("n").cast("long").alias("logical_bytes"))
    # Pages without a host form one group; match it null-safely.
    unique = unique.withColumnRenamed("host", "u_host")
    return (base.join(unique, base["host"].eqNullSafe(unique["u_host"]), "left")
            .select("host", "pages", "logical_bytes", F.coalesce("unique_bytes", F.lit(0)).cast("long").alias("unique_bytes")))


# ------------------------------------------------------------ command history

def _history(corpus: D.Uploads, requests: DataFrame | None, chunks: DataFrame):
    """Versions with intervals, sizes and chunk counts, and the per-digest occurrences of each version."""
    from chunkrank.operators import replay as R
    valid = corpus.valid
    timed = R.versions(R.commands(valid, requests))
    counts = chunks.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_chunks"))
    timed = (timed.join(valid.select("upload_id", "size"), "upload_id").join(counts, "upload_id", "left")
             .withColumn("n_chunks", F.coalesce("n_chunks", F.lit(0)).cast("long")))
    timed = timed.checkpoint(eager=True)
    occ = (chunks.groupBy("upload_id", "digest").agg(F.first("size").alias("size"))
           .join(timed.select("upload_id", "key", "next_key"), "upload_id")).checkpoint(eager=True)
    return timed, occ


def _state_deltas(timed: DataFrame, occ: DataFrame) -> DataFrame:
    from chunkrank.operators import replay as R
    files = R.version_deltas(timed).withColumns({"d_chunks": F.lit(0).cast("long"), "d_bytes": F.lit(0).cast("long")})
    digests = R.digest_islands(occ).withColumns({
        "d_files": F.lit(0).cast("long"), "d_lchunks": F.lit(0).cast("long"), "d_lbytes": F.lit(0).cast("long")})
    return files.unionByName(digests)


def dedup_upload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store totals just after each valid upload, in (uploaded_at, upload_id) order."""
    from chunkrank.operators import replay as R
    corpus = _corpus(spark, folder)
    chunks = corpus.chunks()
    timed, occ = _history(corpus, None, chunks)
    deltas = _state_deltas(timed, occ)
    cols = ["d_files", "d_lchunks", "d_lbytes", "d_chunks", "d_bytes"]
    totals = R.running_totals(deltas, "event_key", cols)
    out = timed.select("upload_id", F.col("key").alias("event_key")).join(totals, "event_key")
    return out.select("upload_id", F.col("d_files").alias("files"), F.col("d_lchunks").alias("logical_chunks"),
                      F.col("d_chunks").alias("unique_chunks"), F.col("d_lbytes").alias("logical_bytes"),
                      F.col("d_bytes").alias("unique_bytes"),
                      D.ratio(F.col("d_lbytes"), F.col("d_bytes")).alias("ratio"))


def _utc_day(micros) -> "F.Column":
    """The UTC calendar day of a time in microseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def daily_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day live files, logical bytes and unique bytes for every UTC day of the history."""
    corpus = _corpus(spark, folder)
    requests = _requests(spark, folder)
    chunks = corpus.chunks()
    timed, occ = _history(corpus, requests, chunks)
    deltas = _state_deltas(timed, occ)
    per_day = deltas.withColumn("day", _utc_day(F.col("event_key.t"))).groupBy("day").agg(
        F.sum("d_files").alias("f"), F.sum("d_lbytes").alias("lb"), F.sum("d_bytes").alias("ub"))
    times = (corpus.meta.select(F.col("uploaded_at").alias("at"))
             .unionByName(requests.select(F.col("requested_at").alias("at"))))
    span = times.agg(F.min(_utc_day(F.unix_micros("at"))).alias("lo"), F.max(_utc_day(F.unix_micros("at"))).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    cum = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(per_day, "day", "left")
    return joined.select("day", *[F.coalesce(F.sum(F.coalesce(c, F.lit(0))).over(cum), F.lit(0)).cast("long").alias(a)
                                  for c, a in [("f", "files"), ("lb", "logical_bytes"), ("ub", "unique_bytes")]])


def _final_live(valid: DataFrame, requests: DataFrame) -> DataFrame:
    """Per path, its live upload after replaying uploads and deletes: ``(path, upload_id)``."""
    from chunkrank.operators import replay as R
    cmds = R.commands(valid, requests)
    last = cmds.groupBy("path").agg(F.max(F.struct(TL.key("at", "id", F.col("r")).alias("k"), "kind", "upload_id")).alias("l"))
    return last.where(F.col("l.kind") == "upload").select("path", F.col("l.upload_id").alias("upload_id"))


def _latest_before(cmds: DataFrame) -> DataFrame:
    """Each command with ``prev``: the path's latest earlier upload or delete ``(k, kind, upload_id)``."""
    k = TL.key("at", "id", F.col("r"))
    tagged = cmds.withColumn("k", k).withColumn(
        "_v", F.when(F.col("kind").isin("upload", "delete"), F.struct("k", "kind", "upload_id")))
    return TL.previous_max(tagged, ["path"], "k", "_v", "prev").drop("_v")


def _quarantine(corpus: D.Uploads, requests: DataFrame, base: str) -> None:
    (corpus.meta.where(F.col("reason").isNotNull()).select("upload_id", "path", "reason")
     .write.parquet(f"{base}/quarantine_uploads"))
    requests.where(~F.col("action").isin("download", "delete")).write.parquet(f"{base}/quarantine_requests")


def dedup_command_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final live catalog after replaying valid uploads and deletes in command order.

    Invalid uploads and requests with other actions are quarantined; deletes of
    paths that were not live at that moment are reported.  Commands become daily
    batches of a store that is never rewritten; chunks that deletions and
    replacements left unused are dropped at the end.
    """
    from chunkrank.operators import batch_store as B
    from chunkrank.operators import replay as R
    raw = _raw(spark, folder)
    corpus = D.Uploads(raw)
    requests = _requests(spark, folder)
    base = scratch_path(spark, "command-replay")
    _quarantine(corpus, requests, base)
    history = _latest_before(R.commands(corpus.valid, requests))
    unknown = history.where((F.col("kind") == "delete")
                            & (F.col("prev").isNull() | (F.col("prev.kind") != "upload")))
    unknown.select(F.col("id").alias("request_id"), "path").write.parquet(f"{base}/unknown_deletes")
    B.append(spark, f"{base}/store", raw, requests)
    B.compact(spark, f"{base}/store")
    return B.open_store(spark, f"{base}/store").files().select("path", "upload_id", "size", "n_chunks")


def served_downloads(corpus: D.Uploads, requests: DataFrame, base: str) -> DataFrame:
    """``(request_id, path, upload_id, file_size)`` of each download whose path was live at that time.

    Requests with an unknown action go to ``base/quarantine_requests``, those for
    paths that were not live to ``base/not_live``.
    """
    from chunkrank.operators import replay as R
    requests.where(~F.col("action").isin("download", "delete")).write.parquet(f"{base}/quarantine_requests")
    history = _latest_before(R.commands(corpus.valid, requests, actions=("delete", "download")))
    downloads = history.where(F.col("kind") == "download")
    live = F.col("prev").isNotNull() & (F.col("prev.kind") == "upload")
    downloads.where(~live).select(F.col("id").alias("request_id"), "path").write.parquet(f"{base}/not_live")
    served = downloads.where(live).select(F.col("id").alias("request_id"), "path", F.col("prev.upload_id").alias("upload_id"))
    return served.join(corpus.valid.select("upload_id", F.col("size").alias("file_size")), "upload_id")


def dedup_download_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each download request answered with the file as stored at request time, restored from chunks."""
    from chunkrank.sources import files as FS
    corpus, base = _corpus(spark, folder), scratch_path(spark, "download")
    served = served_downloads(corpus, _requests(spark, folder), base).select("request_id", "path", "upload_id")
    versions = served.select("upload_id").distinct().withColumn("path", F.col("upload_id").cast("string"))
    restored = _restored(corpus, versions).select(F.col("path").cast("long").alias("upload_id"), "content")
    result = (served.join(restored, "upload_id").select("request_id", "path", "content")
              .withColumn("size", F.length("content").cast("long"))).checkpoint(eager=True)
    accepted, rejected = FS.safe_names(result, folder="request_id")
    rejected.write.parquet(f"{base}/rejected_names")
    FS.write_files(accepted, f"{base}/files")
    return result


def partial_downloads(uploads: DataFrame, requests: DataFrame, base: str, start: "F.Column", length: "F.Column") -> DataFrame:
    """A byte range of each requested file as it was stored at request time.

    ``start`` and ``length`` may use ``request_id``, ``path`` and ``file_size``.
    Reports go below ``base`` as in :func:`served_downloads`.
    """
    from chunkrank.operators.byte_ranges import restore_ranges
    corpus = D.Uploads(uploads)
    ranges = (served_downloads(corpus, requests, base)
              .select(F.col("request_id").alias("range_id"), "*", start.cast("long").alias("start"), length.cast("long").alias("length"))).checkpoint()
    return restore_ranges(ranges, corpus.chunks(), corpus.chunk_store).select(
        "request_id", "path", "file_size", F.col("start").alias("range_start"), "content")


def dedup_delete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every requested path from the store of all uploads, then drop unused chunks."""
    from chunkrank.operators import store as S
    requests = _requests(spark, folder)
    base = scratch_path(spark, "delete")
    store = S.ingest(S.empty_store(spark), _raw(spark, folder))
    gone = requests.where(F.col("action") == "delete").select("path").distinct()
    gone.join(store.catalog.select("path"), "path", "left_anti").write.parquet(f"{base}/unknown_paths")
    after = S.delete_paths(store, gone)
    S.save_store(after, f"{base}/store")
    saved = S.load_store(spark, f"{base}/store")
    refs = saved.recipes.groupBy("digest").agg(F.count(F.lit(1)).alias("ref_count"))
    # Packs whose chunks no remaining file uses are marked reclaimable.  A chunk that was
    # dropped and packed again counts for the pack that holds it now.
    current = (saved.packs.groupBy("digest").agg(F.max(F.struct("uploaded_at", "upload_id", "pack_no")).alias("p"))
               .join(refs, "digest").groupBy("p.upload_id", "p.pack_no").agg(F.sum("ref_count").alias("ref_count")))
    pack_refs = (saved.packs.select("upload_id", "pack_no").distinct().join(current, ["upload_id", "pack_no"], "left")
                 .withColumn("ref_count", F.coalesce("ref_count", F.lit(0))))
    pack_refs.withColumn("reclaimable", F.col("ref_count") == 0).write.parquet(f"{base}/pack_usage")
    return saved.chunks.join(refs, "digest").select("digest", "size", "ref_count")


def store_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """All commands kept as daily batches that are never rewritten, then compacted: where each live chunk lies.

    ``compaction`` beside the store says how many containers and bytes it had before and after.
    """
    from chunkrank.operators import batch_store as B
    base = scratch_path(spark, "batch-store")
    B.append(spark, base, _raw(spark, folder), _requests(spark, folder))
    B.compact(spark, base).write.parquet(f"{base}/compaction")
    return B.open_store(spark, base).places.select("digest", "size", F.col("container").cast("long").alias("container"), "container_offset")


def upload_folder(spark: SparkSession, path: str, base: str, order: "F.Column", m: int = 64, q: int = 512, max_chunk: int = 4096) -> DataFrame:
    """Upload every file below the folder ``path`` into an empty store below ``base``, and report what each one added.

    ``order`` gives each file its place in the upload, a whole number without
    repeats, from its ``path`` within the folder.  Returns ``path``, ``size``,
    ``n_chunks``, ``new_chunks``, ``new_bytes`` and ``containers``.  ``base/recipes`` and
    ``base/chunks`` are the store, ``base/totals`` its seven totals.
    """
    from chunkrank.sources import files as FS
    with measured_broadcasts(spark):
        root = FS.file_system(path)[1].rstrip("/") + "/"
        files = FS.read_files(spark, path).withColumn("path", F.expr("substring(file_id, instr(file_id, {0}) + length({0}))".format(repr(root))))
        sets = {"upload_id": order.cast("long"), "m": F.lit(m), "q": F.lit(q), "max_chunk": F.lit(max_chunk), "uploaded_at": F.col("modified_at")}
        corpus = D.Uploads(files.withColumns(sets))
        chunks = corpus.chunks()
        first = chunks.groupBy("digest").agg(F.min(F.struct("upload_id", "chunk_no", "size")).alias("f")).select("digest", "f.*")
        packs = P.assign_packs(first).checkpoint()
        added = packs.groupBy("upload_id").agg(F.count(F.lit(1)).cast("int").alias("new_chunks"), F.sum("size").cast("long").alias("new_bytes"),
                                               (F.max("pack_no") + 1).cast("int").alias("containers"))
        counts = chunks.groupBy("upload_id").agg(F.count(F.lit(1)).cast("int").alias("n_chunks"))
        report = (corpus.valid.select("upload_id", "path", "size").join(counts, "upload_id", "left").join(added, "upload_id", "left")
                  .na.fill(0).select("path", "size", "n_chunks", "new_chunks", "new_bytes", "containers")).checkpoint()
        corpus.valid.join(chunks, "upload_id").select("path", "chunk_no", "offset", chunks["size"], "digest").write.parquet(f"{base}/recipes")
        corpus.chunk_store().join(packs.select("digest", "upload_id", "pack_no", "pack_offset"), "digest").write.parquet(f"{base}/chunks")
        (D.store_totals(report, chunks).crossJoin(report.agg(F.coalesce(F.sum("containers"), F.lit(0)).alias("containers")))
         .write.parquet(f"{base}/totals"))
        return report


def store_recut_job(spark: SparkSession, folder: str) -> DataFrame:
    """The store of all uploads cut anew with window 64, modulus 512 and maximum 4096, every file proven unchanged."""
    from chunkrank.operators import store as S
    base = scratch_path(spark, "recut")
    S.save_store(S.ingest(S.empty_store(spark), _raw(spark, folder)), f"{base}/old")
    return S.recut(S.load_store(spark, f"{base}/old"), f"{base}/new", 64, 512, 4096)


def dedup_upload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole upload job: quarantine, chunk, store each digest once, recipes, packs, totals; returns the catalog.

    The store is written once to a new folder and committed by appending its
    location to ``commits``; a rerun after a stop finds the commit and does
    not apply any upload again.
    """
    base = scratch_path(spark, "upload-job")
    return run_upload_job(spark, _raw(spark, folder), base)


def run_upload_job(spark: SparkSession, uploads: DataFrame, base: str) -> DataFrame:
    """Apply upload commands to a new store under ``base``; a rerun with the same ``base`` reuses the commit."""
    import uuid

    from pyspark.errors import AnalysisException

    from chunkrank.operators import store as S
    commits_schema = T.StructType([T.StructField("location", T.StringType())])
    try:
        done = spark.read.schema(commits_schema).parquet(f"{base}/commits").collect()
    except AnalysisException:
        done = []
    if done:
        return S.load_store(spark, done[-1]["location"]).catalog.select("path", "upload_id", "size", "n_chunks")
    corpus = D.Uploads(uploads)
    (corpus.meta.where(F.col("reason").isNotNull()).select("upload_id", "path", "reason")
     .write.mode("overwrite").parquet(f"{base}/quarantine"))
    store = S.ingest(S.empty_store(spark), corpus)
    location = f"{base}/store-{uuid.uuid4().hex}"
    S.save_store(store, location)
    saved = S.load_store(spark, location)
    D.store_totals(saved.catalog, saved.recipes).write.parquet(f"{location}-totals")
    spark.createDataFrame([(location,)], commits_schema).coalesce(1).write.mode("append").parquet(f"{base}/commits")
    return saved.catalog.select("path", "upload_id", "size", "n_chunks")
