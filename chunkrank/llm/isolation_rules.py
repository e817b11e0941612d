"""Quality rules: documents whose statistics are easily isolated by random splits are rejected.

A tree cuts the box of all values seen at random places.  Trees hold good
documents only, so a document that lies where good ones are rare ends after a
few cuts.  One forest looks at all statistics at once and one at each of them
alone, where a document that is odd in one way only stands out.  The mean path
length in each forest is compared with its own threshold, calibrated on labelled
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import map_batches, texts
from chunkrank.llm.text_statistics import COUNTS, RATIOS, labelled_statistics, statistics

TREES, TREES_OF_ONE, TREE_ROWS, DEPTH = 128, 16, 256, 12


def expected_path(n: int) -> float:
    """Mean depth at which ``n`` points are isolated from each other."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class Forest:
    """Trees as arrays: feature (-1 in leaves), cut, first child (the second follows), path length in leaves."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    threshold: float

    def paths(self, points: np.ndarray) -> np.ndarray:
        total = np.zeros(len(points))
        rows = np.arange(len(points))
        for feature, cut, child, length in self.trees:
            node = np.zeros(len(points), int)
            for _ in range(DEPTH):
                node = np.where(feature[node] < 0, node, child[node] + (points[rows, feature[node]] > cut[node]))
            total += length[node]
        return total / max(1, len(self.trees))


@dataclass
class Rules:
    """The forest over all statistics, and those over one each; a document has to pass all of them."""

    forests: list[Forest]

    def judge(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which points pass, and their mean path length in the first forest."""
        paths = np.array([f.paths(points) for f in self.forests])
        return (paths >= np.array([[f.threshold] for f in self.forests])).all(axis=0), paths[0]


def grow(points: np.ndarray, low: np.ndarray, high: np.ndarray, random: np.random.Generator) -> tuple:
    """One tree over the box from ``low`` to ``high``; statistics for which these are equal are not cut."""
    nodes = [[-1, 0.0, 0, 0.0]]
    open_nodes = [(0, points, low, high, 0)]
    while open_nodes:
        at, inside, low, high, depth = open_nodes.pop()
        wide = np.flatnonzero(high > low)
        if len(inside) < 2 or depth == DEPTH or not len(wide):
            nodes[at][3] = depth + expected_path(len(inside))
            continue
        feature = int(random.choice(wide))
        cut = random.uniform(low[feature], high[feature])
        nodes[at][:3] = feature, cut, len(nodes)
        right = inside[:, feature] > cut
        for side, keep in enumerate((~right, right)):
            box = low.copy(), high.copy()
            box[1 - side][feature] = cut
            open_nodes.append((len(nodes), inside[keep], *box, depth + 1))
            nodes.append([-1, 0.0, 0, 0.0])
    return tuple(np.array(v) for v in zip(*nodes))


def calibrate(forest: Forest, points: np.ndarray, good: np.ndarray, lost: float) -> Forest:
    """Sets the threshold that rejects most bad rows while losing at most the share ``lost`` of good ones.

    Where that is less than one bad row in a hundred, the forest keeps everything.
    """
    paths = forest.paths(points)
    candidates = np.unique(paths)
    lost_good = np.searchsorted(np.sort(paths[good]), candidates)
    lost_bad = np.searchsorted(np.sort(paths[~good]), candidates)
    allowed = np.flatnonzero(lost_good <= lost * good.sum())
    best = allowed[np.argmax(lost_bad[allowed])]
    if 100 * lost_bad[best] >= (~good).sum():
        forest.threshold = float((candidates[best] + candidates[best - 1]) / 2)
    return forest


def fit(points: np.ndarray, good: np.ndarray, lost: float = 0.0005) -> Rules:
    """Forests that each lose at most the share ``lost`` of good rows.

    Without good or without bad rows there is nothing to calibrate on, and
    everything is kept.
    """
    if not good.any() or good.all():
        return Rules([Forest([], 0.0)])
    random = np.random.default_rng(7)
    sample, low, high = points[good], points.min(axis=0), points.max(axis=0)
    forests = []
    for only in (None, *range(points.shape[1])):
        top = high if only is None else np.where(np.arange(len(high)) == only, high, low)
        trees = [grow(sample[random.permutation(len(sample))[:TREE_ROWS]], low, top, random)
                 for _ in range(TREES if only is None else TREES_OF_ONE)]
        forests.append(calibrate(Forest(trees, 0.0), points, good, lost))
    return Rules([forests[0], *(f for f in forests[1:] if f.threshold)])


def base_failed(n_words, n_repeat_words):
    """The fixed rule: fewer than 50 words, or over half of them in repeated three-word windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def fit_rules(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Rules:
    """The forests for a corpus, from at most ``most`` of its labelled documents that pass the fixed rule."""
    rows = labelled_statistics(docs, labels, most).where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    rows = rows.select("doc_id", "quality", *RATIOS).toPandas().sort_values(["doc_id", "quality", *RATIOS])
    return fit(rows[RATIOS].to_numpy(float), rows["quality"].to_numpy() == 1)


def judged(found: list[tuple], rules: Rules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base_failed``, ``kept`` and mean path length for rows of statistics."""
    values = np.array(found, float).reshape(len(found), len(COUNTS + RATIOS))
    failed = base_failed(values[:, 0], values[:, 4])
    passed, paths = rules.judge(values[:, len(COUNTS):])
    return failed, ~failed & passed, paths


def quality_verdicts(docs: DataFrame, rules: Rules) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, counts, ``base_failed``, ``kept`` and ``path_length``.

    Null and empty texts have no words and fail the fixed rule.  Repeated rows
    get the same verdict each; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t) for t in texts(batch)]
            verdicts = judged(found, rules)
            counts = [pa.array([row[k] for row in found], pa.int64()) for k in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *map(pa.array, verdicts)],
                                             ["doc_id", *COUNTS, "base_failed", "kept", "path_length"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean, kept boolean, path_length double"])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def keep_good_documents(docs: DataFrame, rules: Rules) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judged([statistics(t) for t in texts(batch)], rules)[1]))

    return map_batches(docs, run, docs.schema)
