"""chunkrank: graph ranking and content-defined deduplication as Spark jobs.

Two families of DataFrame operators live here:

* link-graph ranking (PageRank with random jumps, sink mass redistribution,
  thresholds, resumable rounds) in :mod:`chunkrank.operators.graph` and
  :mod:`chunkrank.operators.pagerank`;
* a deduplicating file store (content-defined chunking, MD5 chunk identity,
  recipes, packs, restore, delete, garbage collection) in
  :mod:`chunkrank.operators.dedup` and friends.

Whole jobs that read tables from a folder and return result DataFrames are in
:mod:`chunkrank.plans`; streaming variants in :mod:`chunkrank.streaming`.
"""

__all__ = ["session"]
