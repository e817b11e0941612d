"""Raw sources and sinks: edge-list text files and file trees through the store and back."""

from __future__ import annotations

import os
import random
import tempfile
from chunkrank.operators import pagerank as PR
from chunkrank.sources import edges as E
from chunkrank.sources import files as FS


def test_read_edge_list_text(spark):
    folder = tempfile.mkdtemp(prefix="chunkrank-edges-")
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("1 2 7\n1 2 1\n1\t3 9\n\n2 3 1\r\n3 1 1\n")
    with open(os.path.join(folder, "part-1.txt"), "w") as fh:
        fh.write("3 4 2\n4 4 1\n5 1 3\nbad line\n")
    rows = E.read_edge_list(spark, folder)
    good = rows.where("src is not null and dst is not null")
    assert sorted((r.src, r.dst) for r in good.collect()) == sorted(
        [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1)])
    assert [r.line for r in rows.where("src is null or dst is null").collect()] == ["bad line"]
    graph = PR.build_rank_graph(E.edge_pairs(good.select("src", "dst")))
    ranks = {r.id: r.rank for r in PR.run_rounds(graph, 0.2, 2).ranks.collect()}
    assert abs(ranks[1] - 2213 / 9375) < 1e-12


def test_unsafe_names_are_rejected(spark):
    # Made-up restore targets, some of which try to escape the output folder.
    rows = [("../etc/passwd", b"x"), ("/abs/path", b"x"), ("ok/file", b"x"), ("./ok/file", b"y"),
            ("dir", b"x"), ("dir/inner", b"x"), ("fine.txt", b"z")]
    df = spark.createDataFrame(rows, "path string, content binary")
    accepted, rejected = FS.safe_names(df)
    assert {r.path for r in accepted.collect()} == {"fine.txt", "dir/inner"}
    reasons = {r.path: r.reason for r in rejected.collect()}
    assert reasons["../etc/passwd"] == "parent_segment" and reasons["/abs/path"] == "absolute"
    assert reasons["ok/file"] == "collision" and reasons["./ok/file"] == "collision"
    assert reasons["dir"] == "collision"


def test_every_written_file_is_returned(spark):
    rows = [("./.hidden", b"x", 1), ("_folder/_file", b"yy", 2), ("empty", b"", 3), ("n" * 250, b"z", 4), ("empty", b"", 5)]
    accepted, rejected = FS.safe_names(spark.createDataFrame(rows, "path string, content binary, request_id long"), folder="request_id")
    out = tempfile.mkdtemp(prefix="chunkrank-names-")
    back = FS.read_back(FS.write_files(accepted, f"{out}/files"), f"{out}/files").collect()
    assert {r.name: r.size for r in back} == {"1/.hidden": 1, "2/_folder/_file": 2, "3/empty": 0, f"4/{'n' * 250}": 1, "5/empty": 0}
    assert rejected.isEmpty() and os.listdir(out) == ["files"]


def test_ratio_is_rounded_once(spark):
    from pyspark.sql import functions as F

    from chunkrank.operators.dedup import ratio
    unique = 200_000_000_000
    df = spark.createDataFrame([(unique * 1504999999995 // 10**12, unique), (3, 2), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [1.5, 1.5, None]


def test_many_hubs_are_ranked(spark):
    pairs = spark.createDataFrame([(a, b, 1) for a in range(12) for b in range(12) if a != b], "src long, dst long, multiplicity long")
    graph = PR.build_rank_graph(pairs, hot_targets=2)
    assert graph.vertices.where("salts > 1").count() == 12
    assert all(abs(r.rank - 1 / 12) < 1e-12 for r in PR.run_rounds(graph, 0.15, 3).ranks.collect())


def test_contents_of_listed_files_are_not_sent_to_every_task(spark):
    import pyarrow as pa

    from chunkrank.session import measured_broadcasts

    def read(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"k": pa.array([k], pa.int64()), "content": pa.array([bytes([k]) * 1_000_000], pa.binary())})

    names, before = spark.range(24).withColumnRenamed("id", "k"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with measured_broadcasts(spark):
        contents = [names.repartition(2).mapInArrow(read, "k long, content binary") for _ in range(2)]
        joined = contents[0].join(contents[1].withColumnRenamed("content", "other"), "k")
        assert sum(r.n for r in joined.selectExpr("length(content) + length(other) as n").collect()) == 48_000_000
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
