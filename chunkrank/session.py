"""Session construction and shared-storage helpers.

Jobs that cut lineage or keep state between steps write into the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Only when nothing is configured and Spark runs in local mode do we
fall back to a fresh local temporary folder, so that tests and laptops work.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

# Arrow batches carry whole files' bytes into Python workers; keep them bounded.
ARROW_MAX_BYTES_PER_BATCH = 64 * 1024 * 1024
ARROW_MAX_RECORDS_PER_BATCH = 256


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "chunkrank", driver_memory: str = "12g") -> SparkSession:
    """A session configured the way the jobs in this package expect.

    In local mode the driver JVM does all the work, so its heap is the memory
    knob that matters.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_MAX_RECORDS_PER_BATCH))
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_MAX_BYTES_PER_BATCH))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, configuring one only if unset.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; a missing
    setting is an error there.  In local mode a new temporary folder is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "iterative jobs can cut lineage and survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chunkrank-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path on shared storage for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/jobs/{name}-{uuid.uuid4().hex}"


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Send a table to every task only if it turns out small, not because Spark expects it to be.

    Spark cannot foresee how much a Python function returns.  Bytes of files read
    from a short list of names would pass for small and be collected on the driver.
    """
    limit, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = {k: spark.conf.get(k, None) for k in (limit, measured)}
    spark.conf.set(measured, before[measured] or spark.conf.get(limit))
    spark.conf.set(limit, "-1")
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI as Spark writes it, and the path there."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def arrow_batches_bounded(spark: SparkSession) -> None:
    """Cap Arrow batch sizes for jobs that ship file bytes to Python workers."""
    conf = spark.conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")) > ARROW_MAX_RECORDS_PER_BATCH:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_MAX_RECORDS_PER_BATCH))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_MAX_BYTES_PER_BATCH))
