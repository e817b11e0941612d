"""A deduplicating store that only ever adds to itself, one batch per UTC day.

A batch holds what its day brought: the last command of each path, the recipes
of the files that the day left behind, and the bytes of chunks that no earlier
batch has.  Nothing saved earlier is written again, so an append costs as much as
its own files, however large the store is.  Replaced and deleted files leave dead
chunks, which :func:`compact` drops when it merges the many small containers.

Tables, each a folder in every saved part of the store:

* ``changes``: ``(path, key, upload_id, size, n_chunks, content_md5, day)``, the
  last command of a path on a day; ``upload_id`` is null for a deletion.  A path's
  state is its change with the greatest ``key`` (time, uploads before requests,
  id), so batches may come in any order and any number of times;
* ``recipes``: ``(upload_id, chunk_no, offset, size, digest)``;
* ``places``: ``(digest, size, container, container_offset, day)``, where the bytes are;
* ``containers``: ``(container, size, content)``, chunks end to end, at most 1 MiB
  unless it is a single larger chunk.

A part is written to a new folder and then named in ``commits``, so whatever a
stopped job left behind is never read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chunkrank.functions.packing import PACK_CAPACITY, next_fit
from chunkrank.operators import dedup as D
from chunkrank.operators.packs import assign_packs
from chunkrank.operators.timeline import key

DAY_MICROS = 86_400_000_000
#: Bytes of chunks that one task packs when the store is compacted.
PACKED_BYTES = 256 << 20
COMMITS = "number long, location string, replaces boolean"
SCHEMAS = {
    "changes": "path string, key struct<t: bigint, r: int, i: bigint>, upload_id long, size long, n_chunks int, content_md5 string, day int",
    "recipes": "upload_id long, chunk_no int, offset long, size int, digest string",
    "places": "digest string, size int, container string, container_offset long, day int",
    "containers": "container string, size long, content binary",
}


@dataclass
class BatchStore:
    """The tables of a store as committed at one moment."""

    changes: DataFrame
    recipes: DataFrame
    places: DataFrame
    containers: DataFrame

    def files(self) -> DataFrame:
        """The live files: ``path, upload_id, size, n_chunks, content_md5``."""
        last = self.changes.groupBy("path").agg(F.max(F.struct("key", "upload_id", "size", "n_chunks", "content_md5")).alias("c"))
        return (last.where("c.upload_id is not null")
                .select("path", "c.upload_id", "c.size", "c.n_chunks", "c.content_md5"))

    def chunk_bytes(self, digests: DataFrame) -> DataFrame:
        """``(digest, size, data)`` for each of ``digests(digest)``, cut out of the containers that hold them."""
        wanted = (self.places.join(digests.select("digest").distinct(), "digest", "left_semi")
                  .select("container", F.col("container_offset").alias("offset"), "size", "digest"))
        return D.cut_out(self.containers, wanted, ["container"]).select("digest", "size", "data")

    def restore(self, files: DataFrame) -> DataFrame:
        """``(upload_id, content)`` for each of ``files(upload_id)``; empty files have empty content."""
        recipes = self.recipes.join(files.select("upload_id"), "upload_id", "left_semi")
        rebuilt = D.restore(recipes, self.chunk_bytes(recipes), key="upload_id")
        return (files.select("upload_id").join(rebuilt, "upload_id", "left")
                .select("upload_id", F.coalesce("content", F.lit(b"").cast("binary")).alias("content")))

    def usage(self) -> DataFrame:
        """One row: how many containers the store has, and their bytes."""
        return self.containers.agg(F.count(F.lit(1)).alias("containers"), F.coalesce(F.sum("size"), F.lit(0)).alias("stored_bytes"))


def committed(spark: SparkSession, base: str) -> list:
    """The saved parts that make up the store below ``base``, oldest first: one for each append since the last compaction."""
    try:
        rows = spark.read.schema(COMMITS).parquet(f"{base}/commits").orderBy("number").collect()
    except AnalysisException:
        return []
    return rows[max((k for k, r in enumerate(rows) if r["replaces"]), default=0):]


def open_store(spark: SparkSession, base: str) -> BatchStore:
    """The store below ``base``; an empty one where nothing was committed."""
    locations = [r["location"] for r in committed(spark, base)]
    return BatchStore(*[
        spark.read.schema(schema).parquet(*[f"{where}/{name}" for where in locations]) if locations else spark.createDataFrame([], schema)
        for name, schema in SCHEMAS.items()])


def commit(spark: SparkSession, base: str, tables: dict[str, DataFrame], replaces: bool = False, check=None) -> None:
    """Write tables to a new folder below ``base`` and add it to the store, or let it replace all before.

    ``check``, given the saved tables as a store, may raise to leave the store as it was.
    """
    location, before = f"{base}/parts/{uuid.uuid4().hex}", committed(spark, base)
    for name, schema in SCHEMAS.items():
        tables[name].to(StructType.fromDDL(schema)).write.parquet(f"{location}/{name}")
    if check is not None:
        check(BatchStore(*[spark.read.schema(schema).parquet(f"{location}/{name}") for name, schema in SCHEMAS.items()]))
    number = before[-1]["number"] + 1 if before else 0
    spark.createDataFrame([(number, location, replaces)], COMMITS).coalesce(1).write.mode("append").parquet(f"{base}/commits")


def day_of(micros) -> "F.Column":
    return F.floor(micros / F.lit(DAY_MICROS)).cast("int")


def append(spark: SparkSession, base: str, uploads: DataFrame, requests: DataFrame | None = None) -> None:
    """Add upload commands, and the deletions among ``requests``, to the store below ``base``.

    The commands may span any number of days; each day becomes a batch.  Invalid
    uploads and requests other than ``delete`` are ignored, and so are commands
    that the store has already.  A chunk that several days bring is stored by the
    first of them.
    """
    store, corpus = open_store(spark, base), D.Uploads(uploads)
    commands = corpus.valid.select("path", key("uploaded_at", "upload_id", F.lit(0)).alias("key"), "upload_id", "size", "content_md5")
    if requests is not None:
        deletions = requests.where("action = 'delete'").select("path", key("requested_at", "request_id", F.lit(1)).alias("key"))
        commands = commands.unionByName(deletions, allowMissingColumns=True)
    last = (commands.withColumn("day", day_of(F.col("key.t"))).groupBy("path", "day")
            .agg(F.max(F.struct("key", "upload_id", "size", "content_md5")).alias("c")).select("path", "day", "c.*")
            .join(store.changes.select("path", "key"), ["path", "key"], "left_anti")).checkpoint()
    chunks = corpus.chunk_rows().dropDuplicates(["upload_id", "chunk_no"])
    recipes = chunks.join(last.select("upload_id", "day"), "upload_id").checkpoint()
    counts = recipes.groupBy("upload_id").agg(F.count(F.lit(1)).cast("int").alias("n_chunks"))
    changes = last.join(counts, "upload_id", "left").withColumn(
        "n_chunks", F.when(F.col("upload_id").isNotNull(), F.coalesce("n_chunks", F.lit(0))))

    new = (recipes.groupBy("digest").agg(F.min(F.struct("day", "upload_id", "chunk_no", "offset", "size")).alias("o"))
           .join(store.places.select("digest"), "digest", "left_anti").select("digest", "o.*"))
    packed = (assign_packs(new, also=("offset", "day"))
              .withColumn("container", F.concat_ws("-", "day", "upload_id", "pack_no", F.lit(uuid.uuid4().hex[:8])))).checkpoint()
    pieces = D.cut_out(uploads.where(D.is_valid()), packed.select("upload_id", "offset", "size", "container", "pack_offset"), ["upload_id"])
    commit(spark, base, {
        "changes": changes, "recipes": recipes, "containers": filled(pieces, "pack_offset"),
        "places": packed.select("digest", "size", "container", F.col("pack_offset").alias("container_offset"), "day")})


def filled(pieces: DataFrame, offset: str) -> DataFrame:
    """Containers from ``pieces(container, data)`` in the order of the column ``offset``."""
    return (pieces.groupBy("container").agg(F.expr(f"listagg(data) WITHIN GROUP (ORDER BY {offset})").alias("content"))
            .withColumn("size", F.length("content").cast("long")))


def repacked(chunks: DataFrame, capacity: int = PACK_CAPACITY) -> DataFrame:
    """``chunks(digest, size)`` with a new ``container`` number and ``container_offset``; at most one container is half empty.

    Tasks pack shares of the chunks next-fit, those of more than half the
    capacity first.  A container is then closed only when over half full, so each
    task leaves at most one that is not.  These last ones are few, one for each
    task, and are packed once more as if they were chunks.
    """
    total = chunks.agg(F.sum(F.col("size").cast("long"))).first()[0] or 0
    shares = total // PACKED_BYTES + 1

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(small=pdf["size"] * 2 <= capacity).sort_values(["small", "digest"])
        number, offset = next_fit(pdf["size"].to_numpy(), capacity)
        return pdf.assign(number=number, container_offset=offset)[["digest", "size", "share", "number", "container_offset"]]

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("share")
        number, offset = next_fit(pdf["held"].to_numpy(), capacity)
        return pdf.assign(merged=number, before=offset)[["share", "number", "merged", "before"]]

    share = F.pmod(F.xxhash64("digest"), F.lit(shares))
    packed = (chunks.withColumn("share", share).groupBy("share")
              .applyInPandas(pack, "digest string, size int, share long, number int, container_offset long")).checkpoint()
    loose = (packed.groupBy("share", "number").agg(F.sum(F.col("size").cast("long")).alias("held")).where(f"held * 2 <= {capacity}")
             .withColumn("together", F.lit(0)).groupBy("together").applyInPandas(merge, "share long, number int, merged int, before long"))
    # Numbers from 0 on belong to the merged ones, those from each share's own range to the others.
    return (packed.join(F.broadcast(loose), ["share", "number"], "left")
            .select("digest", "size", F.coalesce(F.col("merged").cast("long"), (F.col("share") + 1) * (1 << 32) + F.col("number")).alias("container"),
                    (F.col("container_offset") + F.coalesce("before", F.lit(0))).alias("container_offset")))


def write_compacted(spark: SparkSession, store: BatchStore, base: str) -> None:
    """Make the live files of ``store`` the content of the one below ``base``, in full containers.

    Nothing changes there unless every live file is restored from the new containers with its old MD5.
    """
    files = store.files().checkpoint()
    recipes = store.recipes.join(files.select("upload_id"), "upload_id", "left_semi").checkpoint()
    live = recipes.groupBy("digest").agg(F.first("size").alias("size"))
    moved = repacked(live).checkpoint()
    pieces = D.cut_out(store.containers, moved.drop("size").withColumnsRenamed({"container": "new", "container_offset": "new_offset"}).join(
        store.places, "digest").select("container", F.col("container_offset").alias("offset"), "size", "new", "new_offset"), ["container"])

    def same_files(saved: BatchStore) -> None:
        restored = saved.restore(files).select("upload_id", F.md5("content").alias("restored"))
        wrong = files.join(restored, "upload_id", "left").where("restored is null or restored <> content_md5").count()
        if wrong:
            raise ValueError(f"{wrong} files would not be restored unchanged; the store below {base} was left as it is")

    last = store.changes.groupBy("path").agg(F.max(F.struct(*[c for c in store.changes.columns if c != "path"])).alias("c")).select("path", "c.*")
    commit(spark, base, {
        "changes": last, "recipes": recipes,
        "containers": filled(pieces.select(F.col("new").alias("container"), "new_offset", "data"), "new_offset"),
        "places": moved.join(store.places.select("digest", "day"), "digest")}, replaces=True, check=same_files)


def before_and_after(before: BatchStore, after: BatchStore) -> DataFrame:
    return before.usage().select(F.lit("before").alias("state"), "*").union(after.usage().select(F.lit("after").alias("state"), "*"))


def compact(spark: SparkSession, base: str) -> DataFrame:
    """Move the chunks of live files into full containers and drop all others.

    The new containers are written beside the old ones and replace them only when
    every live file is restored from them with its old MD5.  Returns a row for
    ``before`` and ``after`` with the number of containers and their bytes.
    Changes of deleted paths stay, so that an old upload which is delivered again
    does not bring its file back.
    """
    store = open_store(spark, base)
    write_compacted(spark, store, base)
    return before_and_after(store, open_store(spark, base))


def numbered(stores: list[BatchStore], table: str) -> DataFrame:
    """A table of all stores, with the position of each in ``store``."""
    return reduce(DataFrame.union, (getattr(s, table).withColumn("store", F.lit(k)) for k, s in enumerate(stores)))


def merge(spark: SparkSession, bases: list[str], target: str) -> tuple[DataFrame, DataFrame]:
    """Merge the stores below ``bases`` into a new one below ``target``, with each chunk once.

    A path has the state of its last command in any store, so the order of
    ``bases`` does not matter, and a later deletion in one store counts for all.
    An upload that went to several stores has the same id in each.  Chunks that
    only replaced or deleted files used stay behind; the old stores are not changed.

    Returns the merged files, ``path, upload_id, size, n_chunks, content_md5`` and
    the number of ``stores`` that held the path, and the containers and bytes
    ``before`` and ``after``.
    """
    if not bases or committed(spark, target):
        raise ValueError(f"a merge needs stores to read and a new place to write to, not {bases} and {target}")
    stores = [open_store(spark, base) for base in bases]
    name = F.concat_ws("/", "store", "container")  # the same name may stand for different containers in two stores
    place = F.min(F.struct(name.alias("container"), "container_offset", "size", "day"))
    united = BatchStore(
        changes=numbered(stores, "changes").drop("store"),
        recipes=numbered(stores, "recipes").drop("store").distinct(),
        places=numbered(stores, "places").groupBy("digest").agg(place.alias("p")).select("digest", "p.*"),
        containers=numbered(stores, "containers").withColumn("container", name).drop("store"))
    write_compacted(spark, united, target)
    merged = open_store(spark, target)
    last = numbered(stores, "changes").groupBy("store", "path").agg(F.max(F.struct("key", "upload_id")).alias("c"))
    holders = last.where("c.upload_id is not null").groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("stores"))
    return merged.files().join(holders, "path"), before_and_after(united, merged)
