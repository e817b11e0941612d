"""Near-duplicate detection between files' sets of chunk digests.

Input everywhere: ``sets(path, digest)`` with distinct rows.

* :func:`similar_pairs` is exact.  It uses prefix filtering: with tokens
  ordered rarest first, two sets with Jaccard >= t must share a token among
  the first ``|A| - ceil(t*|A|) + 1`` tokens of each.  Only those prefix tokens
  are joined, so very common chunks (which sort last) rarely generate
  candidates; every candidate is then verified by counting its shared digests.
* :func:`minhash_pairs` finds candidates with MinHash signatures and LSH
  banding (signatures computed JVM-side as per-file minima of seeded 64-bit
  hashes), then verifies them the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _set_sizes(sets: DataFrame) -> DataFrame:
    return sets.groupBy("path").agg(F.count(F.lit(1)).alias("n"))


def _verify(candidates: DataFrame, sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(path_a, path_b, shared, jaccard)`` for candidate pairs ``(path_a, path_b)``."""
    a = sets.select(F.col("path").alias("path_a"), "digest")
    b = sets.select(F.col("path").alias("path_b"), "digest")
    shared = (candidates.join(a, "path_a").join(b, ["path_b", "digest"])
              .groupBy("path_a", "path_b").agg(F.count(F.lit(1)).alias("shared")))
    na = sizes.select(F.col("path").alias("path_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("path").alias("path_b"), F.col("n").alias("nb"))
    out = shared.join(na, "path_a").join(nb, "path_b")
    jac = F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))
    return out.select("path_a", "path_b", "shared", jac.cast("double").alias("jaccard"))


def similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Every unordered pair of paths with Jaccard similarity >= ``threshold`` (exact)."""
    sizes = _set_sizes(sets)
    freq = sets.groupBy("digest").agg(F.count(F.lit(1)).alias("df"))
    ranked = sets.join(freq, "digest").join(sizes, "path")
    order = Window.partitionBy("path").orderBy("df", "digest")
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1
    prefix = (ranked.withColumn("pos", F.row_number().over(order))
              .where(F.col("pos") <= prefix_len).select("path", "digest", "n"))
    a = prefix.select(F.col("path").alias("path_a"), "digest", F.col("n").alias("na"))
    b = prefix.select(F.col("path").alias("path_b"), "digest", F.col("n").alias("nb"))
    size_ok = ((F.col("nb") >= F.col("na") * F.lit(threshold)) & (F.col("na") >= F.col("nb") * F.lit(threshold)))
    candidates = (a.join(b, "digest").where((F.col("path_a") < F.col("path_b")) & size_ok)
                  .select("path_a", "path_b").distinct())
    return _verify(candidates, sets, sizes).where(F.col("jaccard") >= F.lit(threshold))


def minhash_signatures(sets: DataFrame, num_hashes: int = 128) -> DataFrame:
    """``(path, sig array<bigint>)``: per seed, the minimum seeded hash of the file's digests."""
    mins = [F.min(F.xxhash64(F.col("digest"), F.lit(k))) for k in range(num_hashes)]
    return sets.groupBy("path").agg(F.array(*mins).alias("sig"))


def minhash_pairs(sets: DataFrame, threshold: float = 0.5, num_hashes: int = 128, rows_per_band: int = 4) -> DataFrame:
    """Approximate near-duplicate pairs: LSH candidates over MinHash signatures, verified.

    With 32 bands of 4 rows a pair at Jaccard 0.7 becomes a candidate with
    probability above 0.9998 and a pair at 0.5 with probability about 0.87.
    Returns ``(path_a, path_b, jaccard_estimate)``.
    """
    bands = num_hashes // rows_per_band
    sig = minhash_signatures(sets, num_hashes)
    banded = sig.select("path", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(F.slice("sig", i * rows_per_band + 1, rows_per_band)))).alias("band", "bucket"))
    a = banded.select(F.col("path").alias("path_a"), "band", "bucket")
    b = banded.select(F.col("path").alias("path_b"), "band", "bucket")
    candidates = (a.join(b, ["band", "bucket"]).where(F.col("path_a") < F.col("path_b"))
                  .select("path_a", "path_b").distinct())
    verified = _verify(candidates, sets, _set_sizes(sets))
    return (verified.where(F.col("jaccard") >= F.lit(threshold))
            .select("path_a", "path_b", F.col("jaccard").alias("jaccard_estimate")))
