"""Mixing sources to target weights along a curriculum.

Every source gets a share of all words by its weight, but no more than it can
give when each document is used ``REPEATS`` times.  How strongly a source is
drawn on changes during training: its schedule, integrated, says what part of its
words is used up by any time.  Inverting that gives each document its training
position, and positions order the mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from chunkrank.llm.columns import cut_lineage, few, map_batches, texts

#: Weights are given to sources in the order of their names, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: How strongly a source is drawn on at the start and the end of training, by weight: frequent ones fade out.
SCHEDULES = {5.0: (1.5, 0.5), 2.0: (1.0, 1.0), 1.0: (0.5, 1.5)}
REPEATS = 3
BUCKET_ROWS = 20_000


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``number`` from 0 in the order of a column, nulls last, without gathering them in one task."""
    ordered = rows.repartitionByRange(F.col(column).asc_nulls_last()).sortWithinPartitions(F.col(column).asc_nulls_last())
    ordered = cut_lineage(ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.expr("place >> 33")))
    parts = ordered.groupBy("part").count()  # a row for each partition
    before = F.coalesce(F.sum("count").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    return (ordered.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .withColumn("number", F.col("before") + F.expr("place & ((1L << 33) - 1)")).drop("part", "place", "before"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` for rows of ``source`` and ``size``.

    What a source cannot give is shared out among the others by weight, until
    none is above ``repeats`` times its size.
    """
    sources = numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = cut_lineage(sources.withColumn("weight", weight).drop("number"))
    most, level = repeats * F.col("source_size"), 0.0
    while True:
        full = F.lit(level) * F.col("weight") > most
        total, given, free = sources.agg(F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        new = ((total or 0) - (given or 0)) / free if free else level
        if new <= level:
            break
        level = new
    return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), most.cast("double")))


def deal(sizes: np.ndarray, order: np.ndarray, ratio: float, repeats: int) -> np.ndarray:
    """How often to take each document so that the words taken come to ``ratio`` times all words.

    Longest first, each document makes up for what rounding lost before it.
    """
    copies, owed = np.zeros(len(sizes), int), 0.0
    for i in order:
        owed += ratio * sizes[i]
        if sizes[i]:
            copies[i] = min(repeats, max(0, int(owed / sizes[i] + 0.5)))
            owed -= copies[i] * sizes[i]
    return copies


def positions(sizes: np.ndarray, copies: np.ndarray, schedule: tuple[float, float]) -> list[list[float]]:
    """Training positions from 0 to 1 of each document's copies: all first copies come before any second one."""
    times = np.linspace(0, 1, 1001)
    demand = schedule[0] * times + (schedule[1] - schedule[0]) * times ** 2 / 2
    taken, out, used = max(1, int((sizes * copies).sum())), [[] for _ in sizes], 0
    for turn in range(int(copies.max(initial=0))):
        chosen = np.flatnonzero(copies > turn)
        ends = used + np.cumsum(sizes[chosen])
        for i, at in zip(chosen, np.interp((ends - sizes[chosen] / 2) / taken, demand / demand[-1], times)):
            out[i].append(float(at))
        used = ends[-1]
    return out


def training_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS,
                 schedules: dict[float, tuple[float, float]] = SCHEDULES) -> DataFrame:
    """One row per row of ``docs``: how much of it the mix takes, and when.

    Returns ``row_key`` (hash of ``doc_id`` and ``text``), ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, ``target`` words of the
    source, ``taken`` words and ``positions``, one for each time the document is
    used.  A null source is one of its own and comes last.  Null and empty texts
    have size 0 and are never taken.  The choice depends on the rows alone, so
    reruns agree; an empty table gives no rows.

    Sources are dealt out over buckets of bounded size, each a random part of
    the source that follows its schedule alone; no task sees a whole source.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len((t or b"").split()) for t in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes], ["row_key", "doc_id", "source", "size"])

    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    sized = cut_lineage(map_batches(rows, measure, "row_key long, doc_id long, source string, size long"))
    targets = source_targets(sized, weights, repeats)
    buckets = sized.groupBy("source").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("buckets"))
    shares = targets.join(buckets, targets["source"].eqNullSafe(buckets["source"])).drop(buckets["source"])
    dealt = (sized.join(few(shares.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("bucket", F.pmod(F.xxhash64("row_key"), F.col("buckets"))).drop("buckets"))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("row_key", "ascending"), ("doc_id", "ascending")])
        sizes, keys = group.column("size").to_numpy(), group.column("row_key").to_numpy()
        target, source_size, weight = (group.column(c)[0].as_py() for c in ("target", "source_size", "weight"))
        copies = deal(sizes, np.lexsort((keys, -sizes)), target / max(1, source_size), repeats)
        when = pa.array(positions(sizes, copies, schedules.get(weight, (1.0, 1.0))), pa.list_(pa.float64()))
        return (group.select(["row_key", "doc_id", "source", "size", "source_size", "target"])
                .append_column("taken", pa.array(sizes * copies)).append_column("positions", when))

    return dealt.groupBy("source", "bucket").applyInArrow(
        run, "row_key long, doc_id long, source string, size long, source_size long, target double, taken long, positions array<double>")


def by_position(rows: DataFrame, position: str, others: Column | None = None) -> DataFrame:
    """``rows`` in ranges of a position from 0 to 1, sorted.

    Positions are spread evenly, so the ranges need no sampling pass.  Rows
    without one come after all ranges, dealt out by the whole number ``others``;
    it is left out where every row has a position.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.least(F.floor(F.col(position) * parts), F.lit(parts - 1)).cast("int")
    if others is None:
        return rows.repartitionById(parts, part).sortWithinPartitions(position)
    last = F.pmod(others, F.lit(parts)).cast("int") + parts
    return rows.repartitionById(2 * parts, F.when(F.col(position).isNull(), last).otherwise(part)).sortWithinPartitions(position)


def mixed_documents(docs: DataFrame, position: str | None = None) -> DataFrame:
    """The documents of the mix in training order, repeated as often as they are taken, with all their columns.

    ``position`` names a column to add for the training position, from 0 to 1; it
    replaces one of the same name.
    """
    keys = (T.StructType([T.StructField("row_key", T.LongType()), T.StructField("position", T.DoubleType())]))
    mix = training_mix(docs).select("row_key", F.explode("positions").alias("position"))
    mix = cut_lineage(mix.to(keys))
    docs = docs.drop(position) if position else docs
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key")).dropDuplicates(["row_key"])
    ordered = by_position(rows.join(mix, "row_key"), "position")
    return ordered.select("row.*", F.col("position").alias(position)) if position else ordered.select("row.*")
