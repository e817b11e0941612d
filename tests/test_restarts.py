"""Jobs that must survive a stop: rerunning them does not apply anything twice."""

from __future__ import annotations

import os

import pytest

from chunkrank.operators import dedup as D
from chunkrank.plans import dedup_jobs, graph_jobs
from chunkrank.session import scratch_path
from chunkrank.sources.tables import read_table


def test_upload_job_rerun_reuses_its_commit(spark, odd_dir):
    base = scratch_path(spark, "test-upload-rerun")
    raw = read_table(spark, odd_dir, "file_uploads")
    first = sorted(tuple(r) for r in dedup_jobs.run_upload_job(spark, raw, base).collect())
    stores = [p for p in os.listdir(base.removeprefix("file:")) if p.startswith("store-") and not p.endswith("totals")]
    again = sorted(tuple(r) for r in dedup_jobs.run_upload_job(spark, raw, base).collect())
    assert again == first
    assert [p for p in os.listdir(base.removeprefix("file:")) if p.startswith("store-") and not p.endswith("totals")] == stores
    assert len(first) == D.Uploads(raw).latest.count()


def test_text_ranking_resumes(spark, mid_dir):
    lines = read_table(spark, mid_dir, "link_lines")
    base = scratch_path(spark, "test-text-resume")
    from chunkrank.operators import pagerank as PR
    from chunkrank.sources import edges as E
    pairs = E.edge_pairs(E.parse_edge_lines(lines))
    PR.ResumableRanking(spark, f"{base}/state").run(pairs, 0.15, 5, stop_after=3)
    resumed = {r.id: r.rank for r in graph_jobs.run_text_ranking(spark, lines, base, 0.15, 5).collect()}
    fresh = {r.id: r.rank for r in graph_jobs.run_text_ranking(
        spark, lines, scratch_path(spark, "test-text-fresh"), 0.15, 5).collect()}
    assert resumed.keys() == fresh.keys()
    assert all(abs(resumed[k] - fresh[k]) <= 1e-15 + 1e-12 * fresh[k] for k in fresh)


def test_command_replay_resumes_after_a_stop(spark, odd_dir, monkeypatch):
    import pytest

    from chunkrank.operators import batch_store as B
    raw = read_table(spark, odd_dir, "file_uploads")
    requests = read_table(spark, odd_dir, "file_requests").dropDuplicates(["request_id"])
    base, commit, half = scratch_path(spark, "test-replay-resume"), B.commit, "2026-03-16"

    def stopped(spark, base, tables, **options):
        tables["containers"].write.parquet(f"{base}/parts/unfinished/containers")
        raise RuntimeError("stopped before the commit")

    B.append(spark, base, raw.where(f"uploaded_at < '{half}'"), requests.where(f"requested_at < '{half}'"))
    monkeypatch.setattr(B, "commit", stopped)
    with pytest.raises(RuntimeError):
        B.append(spark, base, raw, requests)
    monkeypatch.setattr(B, "commit", commit)
    B.append(spark, base, raw, requests)
    whole = scratch_path(spark, "test-replay-whole")
    B.append(spark, whole, raw, requests)
    for where in (base, whole):
        B.compact(spark, where)
    resumed, whole = B.open_store(spark, base), B.open_store(spark, whole)
    assert sorted(tuple(r) for r in resumed.files().collect()) == sorted(tuple(r) for r in whole.files().collect())
    assert sorted(r.digest for r in resumed.places.collect()) == sorted(r.digest for r in whole.places.collect())


def test_text_ranking_can_be_run_again_with_its_own_threshold(spark):
    lines = spark.createDataFrame([("f", k, f"{k} {k % 3} 1") for k in range(1, 30)], "file_name string, line_no long, line string")
    base = scratch_path(spark, "test-text-again")
    first = sorted(tuple(r) for r in graph_jobs.run_text_ranking(spark, lines, base, 0.15, 3).collect())
    assert sorted(tuple(r) for r in graph_jobs.run_text_ranking(spark, lines, base, 0.15, 3).collect()) == first
    assert spark.read.parquet(f"{base}/written").count() == 2
    assert graph_jobs.run_text_ranking(spark, lines, base, 0.15, 3, threshold=0.0).count() == 30


def test_a_folder_of_text_files_is_ranked_as_its_lines(spark):
    from pyspark.sql import functions as F
    text = ["1 2 1\n2 3\r\n\n3 1 0.5\n", "4 1\rbad line\r4 4\n", "1 2 1"]
    folder = scratch_path(spark, "test-text-folder")
    for k, content in enumerate(text):
        spark.createDataFrame([(content,)], "value string").coalesce(1).write.option("lineSep", "\n").text(f"{folder}/{k}")
    lines = spark.createDataFrame([("f", k, line) for k, line in enumerate("\n".join(text).splitlines())],
                                  "file_name string, line_no long, line string")
    base = scratch_path(spark, "test-text-folder-ranks")
    got = {r.id: r.rank for r in graph_jobs.rank_text_folder(spark, folder, 0.2, 4, 0.06, base).collect()}
    want = graph_jobs.run_text_ranking(spark, lines, scratch_path(spark, "test-text-lines"), 0.2, 4, 0.0)
    assert got == {r.id: r.rank for r in want.where(F.col("rank") > 0.06).collect()} and 4 not in got and len(got) == 3
    assert spark.read.parquet(f"{base}/quarantine").select("line").collect() == [("bad line",)]


@pytest.mark.parametrize("sent", [0, 100])
def test_links_are_merged_once_whatever_the_size_of_a_batch(spark, monkeypatch, sent):
    from chunkrank.operators import link_table
    monkeypatch.setattr(link_table, "SENT_IDS", sent)
    table = link_table.LinkTable(spark, scratch_path(spark, "test-links"))
    links = spark.range(20).selectExpr("id as link_id", "id % 3 as src", "id as dst", "1d as weight", "timestamp'2026-03-02' as seen_at")
    batches = [links.where("link_id < 8"), links.where("link_id > 4").union(links.where("link_id > 15")), links]
    assert [table.merge(b, str(k)) for k, b in enumerate(batches)] == [8, 12, 0]
    assert sorted(r.link_id for r in table.read().collect()) == list(range(20))


def test_known_links_stay_where_they_are_when_a_batch_is_large(spark, monkeypatch):
    from chunkrank.operators import link_table
    monkeypatch.setattr(link_table, "SENT_IDS", 5)
    table = link_table.LinkTable(spark, scratch_path(spark, "test-large-batch"))
    links = spark.range(40).selectExpr("id as link_id", "id % 3 as src", "id as dst", "1d as weight", "timestamp'2026-03-02' as seen_at")
    sent, broadcast = [], link_table.F.broadcast
    monkeypatch.setattr(link_table.F, "broadcast", lambda df: sent.append(df.count()) or broadcast(df))
    assert [table.merge(links.where(f"link_id < {n}"), str(n)) for n in (20, 40)] == [20, 20]
    assert sum(sent) == 40 and max(sent) < 20  # each id of the second batch is looked up in one of several shares
