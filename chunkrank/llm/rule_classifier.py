"""Quality classifier: a sparse set of weighted rules over text statistics.

Shallow trees propose rules: every path from a root is a conjunction of
comparisons.  A logistic regression with an L1 penalty keeps the few rules that
matter, and these become one Spark column expression.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import cut_lineage
from chunkrank.llm.text_statistics import RATIOS, labelled_statistics, with_statistics

TREES, DEPTH, PENALTY = 30, 3, 0.0005


def tree_rules(node, features: list[str], path: tuple[str, ...] = ()) -> set[str]:
    """The conjunctions on all paths of a fitted tree, as SQL conditions."""
    rules = {" AND ".join(sorted(path))} if path else set()
    if node.subtreeDepth():
        split = node.split()
        name, cut = features[split.featureIndex()], f"{split.threshold()!r}D"
        rules |= tree_rules(node.leftChild(), features, (*path, f"{name} <= {cut}"))
        rules |= tree_rules(node.rightChild(), features, (*path, f"{name} > {cut}"))
    return rules


def fit_rule_weights(rows: DataFrame, features: list[str]) -> tuple[float, dict[str, float]]:
    """Intercept and weight by rule for ``rows`` with the features and ``quality`` (0 or 1).

    Without both labels the rules are empty, and the intercept leans to the one
    label there is; without rows it is 0.
    """
    totals = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return 4.0 * (bool(totals.get(1)) - bool(totals.get(0))), {}
    vectors = VectorAssembler(inputCols=features, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(labelCol="quality", featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH,
                                    featureSubsetStrategy="onethird", subsamplingRate=0.5, seed=7).fit(vectors)
    rules = sorted(set().union(*(tree_rules(t._call_java("rootNode"), features) for t in forest.trees)))
    if not rules:
        return 0.0, {}
    held = rows.select("quality", *(F.expr(f"CAST({r} AS DOUBLE)").alias(f"rule{k}") for k, r in enumerate(rules)))
    vectors = VectorAssembler(inputCols=[f"rule{k}" for k in range(len(rules))], outputCol="rules").transform(held)
    model = LogisticRegression(labelCol="quality", featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY,
                               standardization=False, maxIter=60).fit(vectors.select("quality", "rules"))
    weights = {r: float(w) for r, w in zip(rules, model.coefficients.toArray()) if w}
    return float(model.intercept), weights


def score_column(intercept: float, weights: dict[str, float]) -> Column:
    """The probability of good quality as a column expression over the statistics."""
    terms = [f"IF({rule}, {weight!r}D, 0D)" for rule, weight in weights.items()]
    return F.expr(f"1 / (1 + exp(-({' + '.join([f'{intercept!r}D', *terms])})))")


def quality_scores(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3).

    Rules are learnt from at most ``most`` labelled documents.  Documents whose
    crc32 of the id, written in digits, is a multiple of 5 are held out and
    never learnt from.  Only statistics of the text enter a score.  Null and
    empty texts are scored by the statistics of a text without words.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("long").cast("string")) % 5 == 0, F.lit(False))
    training = cut_lineage(labelled_statistics(docs, labels.where(~held_out), most).select("quality", *RATIOS).coalesce(4))
    score = score_column(*fit_rule_weights(training, RATIOS))
    return (with_statistics(docs).select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
