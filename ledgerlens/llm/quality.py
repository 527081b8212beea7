"""Text quality by a sparse ensemble of rules.

Shallow boosted trees propose rules, each a conjunction of thresholds on text statistics; a lasso logistic regression
keeps the few that matter, and the result is one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written
from ledgerlens.llm.text_arrays import mix, span_hashes, text_bytes, text_slices, word_spans

CLASSES = {
    "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "line_feed": [0x0A], "stop": b".,;:", "loud": b"!?",
    "symbol": [b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in b".,;:!?'\"-()"], "wide": range(0x80, 0x100),
}
STATISTICS = ["n_bytes", "n_words", "word_bytes", "distinct_words", "distinct_lines", "symbol_ends", *(f"{c}_share" for c in CLASSES)]
TRAINING_ROWS = 20_000
Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, threshold) each


@dataclass(frozen=True)
class RuleModel:
    bias: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """The probability of label 1, as an expression over the columns of `text_statistics`."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for statistic, above, threshold in rule:
                value = F.col(STATISTICS[statistic])
                holds = holds & (value > threshold if above else value <= threshold)
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _distinct_share(row: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """For each of n rows the share of its hashes that are distinct; 1 for a row without any."""
    _, where = np.unique(mix(hashes + mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)
    total = np.bincount(row, minlength=n)
    return np.where(total > 0, np.bincount(row[where], minlength=n) / np.maximum(total, 1), 1.0)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; a null text counts as empty."""
    raw, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    starts, ends, first = word_spans(raw, offsets)
    words, row = np.diff(first), np.repeat(np.arange(n), np.diff(first))
    feeds = np.flatnonzero(raw == 0x0A)
    line_starts = np.union1d(offsets[:-1][sizes > 0], feeds + 1)
    line_starts = line_starts[line_starts < len(raw)]
    line_row = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = span_hashes(raw, line_starts, np.append(line_starts[1:], len(raw))) if len(raw) else np.zeros(0, np.uint64)
    symbol = np.isin(np.arange(256), list(CLASSES["symbol"]))
    columns = [sizes, words, (np.bincount(row, ends - starts, n) if len(row) else np.zeros(n)) / np.maximum(words, 1)]
    columns += [_distinct_share(row, span_hashes(raw, starts, ends), n) if len(raw) else np.ones(n), _distinct_share(line_row, lines, n)]
    columns.append((np.bincount(row, symbol[raw[ends - 1]], n) if len(row) else np.zeros(n)) / np.maximum(words, 1))
    for members in CLASSES.values():
        sums = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(members))[raw])])
        columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(sizes, 1))
    return np.column_stack(columns).astype(float)


def text_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` and the statistics of each whole text."""
    kept = documents.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "_text"):
                values = statistics(rows["_text"])
                yield pa.RecordBatch.from_arrays([*[rows[c] for c in keep], *[pa.array(v) for v in values.T]], names=[*keep, *STATISTICS])

    schema = kept.drop("_text").select("*", *[F.lit(0.0).alias(s) for s in STATISTICS]).schema
    return kept.mapInArrow(measure, schema)


def _grow(x: np.ndarray, residual: np.ndarray, rows: np.ndarray, path: Rule, depth: int, found: set[Rule]) -> list[tuple[np.ndarray, float]]:
    """A regression tree on the residuals; adds the path to every node to `found` and returns the leaves."""
    if path:
        found.add(path)
    best = (1e-9, 0, 0.0)
    if depth and len(rows) >= 20:
        base = residual[rows].sum() ** 2 / len(rows)
        for k in range(x.shape[1]):
            value = x[rows, k]
            for cut in np.unique(np.quantile(value, np.linspace(0.02, 0.98, 25), method="lower")):
                low = value <= cut
                n = low.sum()
                if 5 <= n <= len(rows) - 5:
                    below = residual[rows[low]].sum()
                    above = residual[rows].sum() - below
                    gain = below**2 / n + above**2 / (len(rows) - n) - base
                    if gain > best[0]:
                        best = (gain, k, float(cut))
    if best[0] <= 1e-9:
        return [(rows, float(residual[rows].mean()) if len(rows) else 0.0)]
    _, k, cut = best
    low = x[rows, k] <= cut
    return _grow(x, residual, rows[low], (*path, (k, False, cut)), depth - 1, found) + _grow(x, residual, rows[~low], (*path, (k, True, cut)), depth - 1, found)


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 12, depth: int = 3, penalty: float = 1e-3) -> RuleModel:
    """Rules for label 1 from statistics x and labels y of 0 and 1.  With one label or no rows, a constant score."""
    rate = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    bias = float(np.log(rate / (1 - rate)))
    if len(np.unique(y)) < 2:
        return RuleModel(bias, [])
    found: set[Rule] = set()
    margin = np.full(len(y), bias)
    for _ in range(trees):
        for rows, step in _grow(x, y - 1 / (1 + np.exp(-margin)), np.arange(len(y)), (), depth, found):
            margin[rows] += 2.0 * step
    rules = sorted(found)
    holds = np.column_stack([np.all([(x[:, k] > cut) == above for k, above, cut in rule], axis=0) for rule in rules]).astype(float)
    weights, ahead, momentum = np.zeros(len(rules) + 1), np.zeros(len(rules) + 1), 1.0
    weights[-1] = ahead[-1] = bias
    design = np.column_stack([holds, np.ones(len(y))])
    rate_of_descent = 4 * len(y) / np.linalg.norm(design, 2) ** 2
    for _ in range(600):  # accelerated proximal gradient
        slope = design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / len(y)
        step = ahead - rate_of_descent * slope
        step[:-1] = np.sign(step[:-1]) * np.maximum(np.abs(step[:-1]) - rate_of_descent * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = step + (momentum - 1) / following * (step - weights), step, following
    return RuleModel(float(weights[-1]), [(r, float(w)) for r, w in zip(rules, weights, strict=False) if abs(w) > 1e-6])


def training_sample(measured: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """_label and all columns of at most `rows` labelled documents, those first by a hash of doc_id."""
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("_label"))
    labelled = measured.join(known, "doc_id")
    # Order and limit alone would gather `rows` rows of every partition.  The bound on the hash leaves few more than `rows` in all.
    share = (rows + 10 * math.isqrt(rows) + 100) / max(1, labelled.count())
    if share < 1:
        labelled = labelled.filter(F.xxhash64("doc_id") < int((2 * share - 1) * 2**63))
    return labelled.orderBy(F.xxhash64("doc_id")).limit(rows)


def learn_quality(measured: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on at most `rows` labelled documents.  `measured` has doc_id and statistics."""
    sample = training_sample(measured, labels, rows).select("_label", *STATISTICS).toPandas()
    return fit_rules(sample[STATISTICS].to_numpy(float), sample["_label"].to_numpy(float))


def score_quality(measured: DataFrame, labels: DataFrame, may_learn: str = "true") -> DataFrame:
    """Add score, the probability that a document is of good quality, learned from the rows where `may_learn` holds.

    The statistics are written once, since learning and scoring both read them.  Empty texts are scored like others.
    """
    measured = written(measured, "text-statistics")
    return measured.withColumn("score", learn_quality(measured.filter(may_learn), labels).score())
