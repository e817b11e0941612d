"""File sources and sinks: binary files in, restored files out.

Restored files are written by Spark tasks to any shared file system that Arrow
can open by its URI.  Each file is first written elsewhere under a unique name
and then moved, so a retried or speculative task can neither leave a partial
file nor a duplicate: the last move wins and every attempt writes the same bytes.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkrank.session import checkpoint_root, file_system

#: How many bytes of files one task reads.
TASK_BYTES = 128 << 20


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(name, size, modified_at)`` of every file below ``path``.

    Tasks list the folders of one depth side by side and hand on the folders in
    them, so the listing never passes through the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(path)
        for batch in batches:
            for folder in batch.column("name").to_pylist():
                inside = system.get_file_info(fs.FileSelector(folder))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.path for f in inside], pa.string()), pa.array([f.size if f.is_file else None for f in inside], pa.int64()),
                     pa.array([f.mtime for f in inside], pa.timestamp("us", "UTC"))], ["name", "size", "modified_at"])

    checkpoint_root(spark)
    folders, found = spark.createDataFrame([(file_system(path)[1],)], "name string"), []
    while not folders.isEmpty():
        inside = folders.select("name").repartition("name").mapInArrow(run, "name string, size long, modified_at timestamp").checkpoint()
        found.append(inside.where("size is not null"))
        folders = inside.where("size is null")
    return reduce(DataFrame.union, found)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as ``(file_id, size, content, modified_at)``; ``file_id`` is its URI.

    Empty files and names that begin with a dot or an underscore, which Spark's
    own file sources leave out, are files like any other.
    """
    root = file_system(path)[1]
    uri = urlsplit(path)
    prefix = "file:" if uri.scheme in ("", "file") else f"{uri.scheme}://{uri.netloc if root.startswith('/') else ''}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(path)
        for batch in batches:
            for k, name in enumerate(batch.column("name").to_pylist()):
                with system.open_input_stream(name) as stream:
                    content = stream.read()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([prefix + name]), pa.array([len(content)], pa.int64()), pa.array([content], pa.binary()),
                     batch.column("modified_at").slice(k, 1)], ["file_id", "size", "content", "modified_at"])

    listed = list_files(spark, path)
    tasks = max(spark.sparkContext.defaultParallelism, (listed.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES)
    return listed.repartition(int(tasks), "name").mapInArrow(run, "file_id string, size long, content binary, modified_at timestamp")


def as_uploads(files: DataFrame, m: int, q: int, max_chunk: int) -> DataFrame:
    """Turn ``read_files`` rows into upload commands for the store, with one parameter set.

    The file's path is its store path, its modification time the upload time,
    and the upload id a 64-bit hash of path and time.
    """
    return files.select(
        F.xxhash64("file_id", "modified_at").alias("upload_id"), F.col("file_id").alias("path"), "content",
        F.lit(m).cast("int").alias("m"), F.lit(q).cast("int").alias("q"),
        F.lit(max_chunk).cast("int").alias("max_chunk"), F.col("modified_at").alias("uploaded_at"))


def output_name() -> "F.Column":
    """Relative output name of ``path``: ``.`` and empty segments dropped."""
    segments = F.filter(F.split(F.col("path"), "/"), lambda s: (s != "") & (s != "."))
    return F.array_join(segments, "/")


def safe_names(files: DataFrame, folder: str | None = None):
    """Split ``files(path, ...)`` into ``(accepted with name, rejected with reason)``.

    With ``folder``, each file goes into a folder named by that column.

    Rejected: absolute paths, paths with a ``..`` segment, empty names, and
    names that collide with another file's name or with a folder another file needs.
    """
    named = files.withColumn("name", output_name())
    segments = F.split(F.col("path"), "/")
    unsafe = (F.when(F.col("path").startswith("/"), F.lit("absolute"))
              .when(F.array_contains(segments, ".."), F.lit("parent_segment"))
              .when(F.col("name") == "", F.lit("empty_name")))
    named = named.withColumn("reason", unsafe)
    if folder:
        named = named.withColumn("name", F.concat_ws("/", F.col(folder).cast("string"), "name"))
    ok = named.where(F.col("reason").isNull())
    dup = ok.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("name")
    # Every folder a file needs: the prefixes of its name.
    parts = F.split(F.col("name"), "/")
    depths = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(
        F.array().cast("array<int>"))
    folders = (ok.select(F.explode(F.transform(
        depths, lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("name"))
        .where(F.col("name").isNotNull()).distinct())
    clash = dup.unionByName(folders).distinct().withColumn("clash", F.lit(True))
    checked = ok.join(clash, "name", "left")
    accepted = checked.where(F.col("clash").isNull()).drop("clash", "reason")
    rejected = (named.where(F.col("reason").isNotNull()).select("path", "name", "reason")
                .unionByName(checked.where(F.col("clash").isNotNull())
                             .select("path", "name", F.lit("collision").alias("reason"))))
    return accepted, rejected


def write_files(files: DataFrame, directory: str) -> DataFrame:
    """Write ``files(name, content)`` under ``directory`` (created as needed); returns ``name`` and ``size`` of each.

    A file is written to a folder beside ``directory`` and then moved, so that a
    task that is killed leaves no part of a file among the results.
    """
    unfinished = f"{directory.rstrip('/')}-unfinished-{uuid.uuid4().hex}"
    system, parts = file_system(unfinished)
    system.create_dir(parts, recursive=True)
    system.create_dir(file_system(directory)[1], recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(directory)
        for batch in batches:
            names, sizes = batch.column(0).to_pylist(), []
            for name, content in zip(names, batch.column(1).to_pylist()):
                target, part = f"{root}/{name}", f"{parts}/{uuid.uuid4().hex}"
                system.create_dir(target.rpartition("/")[0], recursive=True)
                with system.open_output_stream(part) as stream:
                    stream.write(content or b"")
                system.move(part, target)
                sizes.append(len(content or b""))
            yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "size": pa.array(sizes, pa.int64())})

    written = files.select("name", "content").mapInArrow(run, "name string, size long").checkpoint(eager=True)
    system.delete_dir(parts)
    return written


def read_back(written: DataFrame, directory: str) -> DataFrame:
    """The files that ``written(name)`` names under ``directory``, as ``(name, size, content_md5)``.

    Files are opened by name, so empty ones and names that begin with a dot or
    an underscore are read like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(directory)
        for batch in batches:
            names, sizes, digests = batch.column(0).to_pylist(), [], []
            for name in names:
                with system.open_input_stream(f"{root}/{name}") as stream:
                    content = stream.read()
                sizes.append(len(content))
                digests.append(hashlib.md5(content).hexdigest())
            yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "size": pa.array(sizes, pa.int64()),
                                              "content_md5": pa.array(digests, pa.string())})

    return written.select("name").mapInArrow(run, "name string, size long, content_md5 string")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
