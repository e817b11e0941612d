"""Archives too large for one row: saved as blocks, and cut into chunks as if read in one pass.

Where a content-defined chunk ends depends on where the last one ended, which
seems to need one pass from the first byte to the last.  But a block of bytes
only has to know how far before it the last cut lies, and that is less than the
largest chunk.  So each block is cut at once for every such distance (the cuts soon
fall together), which gives a short table: distance on entry, distance on exit.
Chaining these tables tells every block its true entry, and then all blocks are
cut independently.  The result does not depend on the size of the blocks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.functions.chunking import anchors, valid_params
from chunkrank.operators import dedup as D
from chunkrank.operators.timeline import running_sums
from chunkrank.session import arrow_batches_bounded, scratch_path

BLOCK_BYTES = 4 << 20
#: Blocks whose tables are chained in one task; the chains are then joined in one task again.
CHAINED_BLOCKS = 1024
BLOCKS = "block_no long, start long, lead int, content binary"


def archive_pieces(texts: DataFrame, order: str) -> DataFrame:
    """``(start, data)`` of each of ``texts(order, data)`` in one archive that holds them in ascending order."""
    ends = running_sums(texts.select(order, "data", F.length("data").cast("long").alias("end")), order, ["end"])
    return ends.select((F.col("end") - F.length("data")).alias("start"), "data")


def save_blocks(pieces: DataFrame, path: str, lead: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the bytes of ``pieces(start, data)``, which lie end to end, as blocks and return these.

    A block also has the ``lead`` bytes before its ``start`` (fewer at the
    beginning), so that it can be cut without looking at its neighbours.
    """
    first = F.col("start").cast("long")
    last = first + F.length("data") - 1
    blocks = F.sequence(F.floor(first / block_bytes), F.floor((last + lead) / block_bytes))
    low = F.greatest(first, F.col("block_no") * block_bytes - lead)
    high = F.least(last + 1, (F.col("block_no") + 1) * block_bytes)
    # A piece that ends before the archive does may reach into blocks that have no bytes of their own.
    parts = (pieces.where("length(data) > 0").withColumn("block_no", F.explode(blocks))
             .select("block_no", low.alias("at"), F.substring("data", (low - first + 1).cast("int"), (high - low).cast("int")).alias("data")))
    joined = (parts.groupBy("block_no").agg(F.min("at").alias("from"), F.expr("listagg(data) WITHIN GROUP (ORDER BY at)").alias("content"))
              .select("block_no", (F.col("block_no") * block_bytes).alias("start"), (F.col("block_no") * block_bytes - F.col("from")).cast("int").alias("lead"),
                      "content").where("length(content) > lead"))
    joined.write.parquet(path)
    return pieces.sparkSession.read.schema(BLOCKS).parquet(path)


def next_cuts(last: np.ndarray, points: np.ndarray, m: int, largest: int) -> np.ndarray:
    """The cut after each of the cuts ``last``: the first anchor at least ``m`` bytes on, or ``largest`` bytes on."""
    at = np.searchsorted(points, last + m)
    return np.minimum(np.append(points, np.iinfo(np.int64).max)[at], last + largest)


def cuts_before(end: int, last: int, points: list[int], m: int, largest: int) -> list[int]:
    """All cuts that follow the cut ``last``, up to ``end``."""
    cuts, at = [], 0
    while True:
        at = bisect_left(points, last + m, at)
        last = min(points[at], last + largest) if at < len(points) else last + largest
        if last >= end:
            return cuts
        cuts.append(last)


def block_exits(content: bytes, lead: int, m: int, q: int, largest: int) -> np.ndarray:
    """How far before a block's end its last cut lies, for each distance of the cut before its start, from 0 to ``largest``.

    One entry is enough where that distance does not matter.
    """
    end, points = len(content), anchors(content, m, q)
    points = points[points >= lead]
    cuts, entry = np.unique(lead - np.arange(largest + 1), return_inverse=True)  # each entry's latest cut
    while len(cuts) > 1:
        after = next_cuts(cuts, points, m, largest)
        running = (after < end) & (cuts < cuts[-1])  # only those behind the last go on, so that all soon fall together
        if not running.any():
            break
        cuts, merged = np.unique(np.where(running, after, cuts), return_inverse=True)
        entry = merged[entry]
    else:
        cuts = np.array([*cuts, *cuts_before(end, int(cuts[0]), points.tolist(), m, largest)])[-1:]
    return (end - cuts)[entry] if len(cuts) > 1 else end - cuts


def entries(exits: DataFrame) -> DataFrame:
    """``(block_no, entry)``: how far before each block's start the last cut lies, from the tables ``exits(block_no, exits)``.

    Runs of blocks are chained side by side, then the chains one after another.
    """
    exits = exits.withColumn("run", F.floor(F.col("block_no") / CHAINED_BLOCKS))

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for own in pdf.sort_values("block_no")["exits"]:
            whole = own if whole is None or len(own) == 1 else own[whole]
        return pd.DataFrame({"run": pdf["run"][:1], "exits": [whole]})

    def follow(pdf: pd.DataFrame, name: str, last: int) -> pd.DataFrame:
        pdf, found = pdf.sort_values(name), []
        for own in pdf["exits"]:
            found.append(last)
            last = int(own[min(last, len(own) - 1)])
        return pd.DataFrame({name: pdf[name], "entry": found})

    runs = (exits.groupBy("run").applyInPandas(chain, "run long, exits array<int>").withColumn("together", F.lit(0)).groupBy("together")
            .applyInPandas(lambda pdf: follow(pdf, "run", 0), "run long, entry int"))
    return exits.join(runs, "run").groupBy("run").applyInPandas(lambda pdf: follow(pdf, "block_no", int(pdf["entry"].iloc[0])), "block_no long, entry int")


def cut_blocks(blocks: DataFrame, m: int, q: int, largest: int) -> DataFrame:
    """The chunks of an archive saved as ``blocks``: ``offset``, ``size``, ``digest``, and ``block_no`` and ``at`` to find their bytes.

    Cuts are those of one pass over all bytes.  Blocks need a lead of ``largest``.
    A chunk belongs to the block in which it ends.
    """
    if not valid_params(m, q, largest):
        raise ValueError(f"not a valid set of chunking parameters: {m}, {q}, {largest}")
    spark = blocks.sparkSession
    arrow_batches_bounded(spark)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [block_exits(c, lead, m, q, largest) for c, lead in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["block_no", "exits"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_no, start, lead, content, entry, final in zip(*(c.to_pylist() for c in batch.columns)):
                points = anchors(content, m, q)
                cuts = [lead - entry, *cuts_before(len(content), lead - entry, points[points >= lead].tolist(), m, largest)]
                cuts += [len(content)] if final else []
                digests = [hashlib.md5(memoryview(content)[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])]
                at = np.array(cuts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at[:-1] + start - lead), pa.array(np.diff(at), pa.int32()), pa.array(digests, pa.string()),
                     pa.array([block_no] * len(digests), pa.int64()), pa.array(at[:-1])], ["offset", "size", "digest", "block_no", "at"])

    # Read from a table, whose size Spark knows, the entries are sent to every task unless there are very many.
    saved = scratch_path(spark, "block-entries")
    exits = blocks.select("block_no", "lead", "content").mapInArrow(tables, "block_no long, exits array<int>").checkpoint()
    entries(exits).write.parquet(saved)
    known = spark.read.schema("block_no long, entry int").parquet(saved)
    last = known.agg(F.max("block_no")).first()[0]
    rows = blocks.join(known, "block_no").select("block_no", "start", "lead", "content", "entry", (F.col("block_no") == F.lit(last)).alias("final"))
    return rows.mapInArrow(cut, "offset long, size int, digest string, block_no long, at long")


def upload_archive(pieces: DataFrame, base: str, m: int, q: int, largest: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Store the archive ``pieces(start, data)`` below ``base``, each distinct chunk once; returns its chunks.

    Columns are ``offset``, ``size``, ``digest`` and ``first_offset``, the place of
    the chunk whose bytes are stored.  ``base/chunks`` has the bytes,
    ``base/recipe`` the chunks and ``base/totals`` the sums and their ratio.  The
    archive is put together again from these tables; a difference raises.
    """
    spark = pieces.sparkSession
    blocks = save_blocks(pieces, f"{base}/blocks", largest, block_bytes)
    chunks = cut_blocks(blocks, m, q, largest).checkpoint()
    owners = chunks.groupBy("digest").agg(F.min(F.struct("offset", "size", "block_no", "at")).alias("o"))
    wanted = owners.select("digest", "o.block_no", F.col("o.at").alias("offset"), "o.size")
    D.cut_out(blocks, wanted, ["block_no"]).select("digest", "size", "data").write.parquet(f"{base}/chunks")
    (chunks.join(owners.select("digest", F.col("o.offset").alias("first_offset")), "digest")
     .select("offset", "size", "digest", "first_offset").write.parquet(f"{base}/recipe"))
    recipe, stored = spark.read.parquet(f"{base}/recipe"), spark.read.parquet(f"{base}/chunks")
    one_file = spark.range(1).where(F.lit(not recipe.isEmpty()))
    D.store_totals(one_file, recipe).write.parquet(f"{base}/totals")
    again = save_blocks(recipe.join(stored.select("digest", "data"), "digest").select(F.col("offset").alias("start"), "data"),
                        f"{base}/restored", largest, block_bytes)
    sums = [side.select("block_no", F.md5("content").alias(name)) for side, name in ((blocks, "saved"), (again, "restored"))]
    if n := sums[0].join(sums[1], "block_no", "full").where("not saved <=> restored").count():
        raise ValueError(f"{n} blocks of the archive below {base} are not restored unchanged")
    return recipe
