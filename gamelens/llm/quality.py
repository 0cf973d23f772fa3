"""Text quality classifier: Naive Bayes features with a linear hinge-loss model.

A text is the set of its hashed character n-grams, with word n-grams of one repeated word all
counting as one feature for each length. Each n-gram is scaled by the log ratio of its
smoothed frequency in good and in bad texts, and a linear support vector machine is fitted on
the scaled indicators by dual coordinate descent. A logistic curve, fitted on labelled texts
that the machine has not seen, turns margins into scores from 0 to 1.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.ngrams import distinct, hashed_set
from gamelens.session import scratch_path

SIZES = (1, 2, 3)
BITS = 17


def features(text: str | None, scratch: np.ndarray) -> np.ndarray:
    """The n-grams of a whole text as indices below 2 ** BITS, each once (null: none)."""
    text = text or ""
    grams = hashed_set(text, SIZES, BITS, scratch)
    words = text.split()
    same = np.fromiter(map(operator.eq, words, words[1:]), bool, max(len(words) - 1, 0))
    repeats = []
    while same.any():
        repeats.append(len(repeats))
        same = same[1:] & same[:-1] if len(repeats) < 4 else same[:0]
    return distinct(np.concatenate([grams, np.array(repeats, np.int64)]), scratch)


@dataclass(frozen=True)
class QualityModel:
    """`weights` are for unscaled indicators; `ratios` give each text's length in scaled space."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[grams]).sum())
        return float(self.weights[grams].sum() / length if length else 0.0) + self.bias

    def score(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset,
                                              -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's share of good texts to its share of bad ones, add-one smoothed."""
    count = np.ones((2, 1 << BITS))
    for grams, label in zip(rows, good):
        count[int(label), grams] += 1
    share = count / (np.array([[(~good).sum()], [good.sum()]]) + 2)
    return np.log(share[1] / share[0])


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray,
                            size: int, cost: float, epochs: int) -> np.ndarray:
    """Weights of a linear support vector machine with hinge loss; the last one is the bias.

    One dual variable per text is optimised exactly at a time, in an order shuffled by epoch.
    Both classes weigh the same in total.
    """
    weights = np.zeros(size + 1)
    sign = np.where(good, 1.0, -1.0)
    bound = cost * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    squares = np.array([np.square(v).sum() + 1 for v in values])
    dual = np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            new = min(max(dual[i] - slack / squares[i], 0.0), bound[i])
            step = (new - dual[i]) * sign[i]
            if step:
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return weights


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled margins, by Newton's method."""
    # Smoothed targets keep the curve finite when the margins part the classes fully.
    n = good.sum(), (~good).sum()
    target = np.where(good, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 1e-3), float(beta[1])


def fit(labelled: DataFrame, max_rows: int = 12_000, cost: float = 1.0, epochs: int = 30,
        max_grams: int = 1 << 26) -> QualityModel | None:
    """Fit on `labelled` (doc_id, text, quality), on at most `max_rows` texts.

    More texts than that are sampled by a hash of their id, and a repeated id counts once. Very
    long texts make the sample smaller: together its texts have at most `max_grams` distinct
    n-grams, of 4 bytes each. Null labels are ignored; a null text counts as empty. Every fifth
    text sets the score curve only. Without both classes there is no model (None).
    """
    rank = F.xxhash64(F.col("doc_id").cast("string"))
    sample = (labelled.where(F.col("quality").isNotNull())
              .select(rank.alias("rank"), "text", (F.col("quality") > 0).alias("good")))
    chosen = sample.select("rank").distinct().orderBy("rank").limit(max_rows).agg(F.max("rank")).first()[0]
    if chosen is None:
        return None

    def grams(batches):
        scratch = np.empty(1 << BITS, np.int64)
        for batch in batches:
            sets = [features(t.as_py(), scratch).astype(np.int32) for t in batch["text"]]
            yield pa.record_batch({"rank": batch["rank"], "good": batch["good"],
                                   "grams": pa.array(sets, pa.list_(pa.int32()))})

    once = (sample.where(F.col("rank") <= chosen)
            .groupBy("rank").agg(F.min(F.struct("good", "text")).alias("row"))
            .select("rank", "row.*"))
    schema, path = "rank long, good boolean, grams array<int>", scratch_path(
        labelled.sparkSession, "quality-sample")
    once.mapInArrow(grams, schema).write.parquet(path)
    saved = labelled.sparkSession.read.schema(schema).parquet(path)
    sizes = saved.select("rank", F.size("grams").alias("size")).toArrow().sort_by("rank")
    fit_in = int((np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= max_grams).sum())
    if not fit_in:
        return None
    table = saved.where(F.col("rank") <= sizes["rank"][fit_in - 1].as_py()).toArrow().sort_by("rank")
    rows = [g.values.to_numpy() for g in table["grams"]]
    good = table["good"].to_numpy().astype(bool)
    held = np.arange(len(rows)) % 5 == 4
    if len({*good[~held]}) < 2:
        return None
    fitted = [r for r, h in zip(rows, held) if not h]
    ratios = log_count_ratios(fitted, good[~held])
    scaled = []
    for r in fitted:
        v = ratios[r]
        scaled.append(v / (np.sqrt(np.square(v).sum()) or 1.0))
    weights = dual_coordinate_descent(fitted, scaled, good[~held], 1 << BITS, cost, epochs)
    model = QualityModel(weights[:-1] * ratios, ratios, float(weights[-1]), 1.0, 0.0)
    curve = held if len({*good[held]}) == 2 else ~held
    margins = np.array([model.margin(r) for r, c in zip(rows, curve) if c])
    slope, offset = _logistic(margins, good[curve])
    return QualityModel(model.weights, ratios, model.bias, slope, offset)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Score of each whole text from 0 to 1, higher for better text.

    Null and empty texts get the score of a text without n-grams. Without a model every text
    scores 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scratch = np.empty(1 << BITS, np.int64)
        return pa.array([model.score(features(t.as_py(), scratch))
                         for t in texts], pa.float64())

    return score(text)
