"""Score text quality with naive Bayes support vectors.

A text is the set of its n-grams: its words, and runs of up to three word shapes (capitals, the
signs that follow the word, and whether it repeats the word before it). Each n-gram's indicator
is scaled by its log-count ratio between the classes, and a linear model with hinge loss is fitted
to that by dual coordinate descent. A logistic curve, fitted on sample rows that the linear model
didn't see, turns margins into probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.arrays import as_arrays, mixed, pieces, word_hashes
from authlens.llm.sampling import bucket, labelled_sample
from authlens.llm.text import read

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_BITS, SHAPE_BITS = 16, 14
FEATURES = (1 << WORD_BITS) + (1 << SHAPE_BITS)


@dataclass
class QualityModel:
    """``weights`` of the n-grams and the logistic curve ``slope * margin + offset``."""

    weights: np.ndarray
    slope: float
    offset: float


def ngram_sets(values: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, joined, and where each text's begin (one entry more)."""
    texts = as_arrays(values)
    begins, ends, firsts = texts.words()
    of_text = np.repeat(np.arange(len(values)), np.diff(firsts))
    words = word_hashes(texts, begins, ends, WORD_BITS)
    capitals = np.concatenate([[0], np.cumsum(texts.capital)])
    capitals = capitals[ends] - capitals[begins]
    last = texts.starts[of_text + 1] - 1  # the zero after the text
    signs = [np.where(texts.letter[at], 0, texts.codes[at]) for at in (ends, np.minimum(ends + 1, last))]
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (of_text[1:] == of_text[:-1])
    kind = np.select([capitals == 0, (capitals == ends - begins) & (capitals > 1)], [0, 1], 2) + 3 * again
    shape = mixed((kind.astype(np.uint64) << np.uint64(42)) + (signs[0].astype(np.uint64) << np.uint64(21)) + signs[1], 30)
    found = [of_text * FEATURES + words]
    run = np.zeros(len(words), dtype=np.uint64)
    for n in range(min(3, len(words))):
        size = len(words) - n
        run = run[:size] * np.uint64(0x100000001B3) + shape[n:].astype(np.uint64) + np.uint64(1)
        within = of_text[n:] == of_text[:size]
        found.append((of_text[:size] * FEATURES + (1 << WORD_BITS) + mixed(run, SHAPE_BITS))[within])
    found = np.unique(np.concatenate(found))
    return found % FEATURES, np.searchsorted(found, np.arange(len(values) + 1) * FEATURES)


def collect_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values, out = batch["text"].tolist(), []
        for piece in pieces(values):
            found, starts = ngram_sets(values[piece])
            out += [found[a:b].astype(np.int32).tobytes() for a, b in zip(starts[:-1], starts[1:])]
        yield pd.DataFrame({"label": batch["label"], "ngrams": out})


def hinge_fit(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: float, passes: int) -> np.ndarray:
    """Dual coordinate descent for a linear model with hinge loss; ``y`` is -1 or 1. A row's
    values are ``scale`` at its n-grams, divided by their norm."""
    values = [scale[row] / max(1e-9, np.linalg.norm(scale[row])) for row in rows]
    squares = [float(v @ v) or 1.0 for v in values]
    weights, dual, order = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = y[i] * (weights[rows[i]] @ values[i]) - 1.0
            step = min(max(dual[i] - gradient / squares[i], 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * y[i] * values[i]
    return weights


def logistic_fit(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve that turns margins into the probability of ``y`` = 1."""
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    target = np.where(y > 0, (np.sum(y > 0) + 1) / (np.sum(y > 0) + 2), 1 / (np.sum(y <= 0) + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-9)) @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta = np.clip(beta, -30, 30)
    return max(0.0, float(beta[0])), float(beta[1])


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> QualityModel:
    """Fit a model on at most ``sample_rows`` of the labelled documents (``labels``: ``doc_id``
    and ``label``, 1 for good texts). If one class is missing, every text gets the share of the
    label 1 in the sample, or 0.5 without any labels."""
    sample = labelled_sample(docs, labels, sample_rows).repartition(8)
    found = sample.select("text", F.col("label").cast("int").alias("label")).mapInPandas(
        collect_ngrams, "label int, ngrams binary"
    ).collect()
    found = sorted((row["ngrams"], row["label"]) for row in found)  # the same order in every run
    rows = [np.frombuffer(ngrams, dtype=np.int32) for ngrams, _ in found]
    y = np.array([1 if label == 1 else -1 for _, label in found])
    if len(set(y)) < 2:
        share = (np.sum(y > 0) + 1) / (len(y) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    fold = np.random.default_rng(11).permutation(len(rows)) % 4
    fit, rest = np.flatnonzero(fold), np.flatnonzero(fold == 0)
    counts = [np.bincount(np.concatenate([rows[i] for i in fit if y[i] == k] or [rows[0][:0]]), minlength=FEATURES) + 1.0 for k in (1, -1)]
    ratio = np.log((counts[0] / counts[0].sum()) / (counts[1] / counts[1].sum()))
    weights = hinge_fit([rows[i] for i in fit], y[fit], ratio, cost=1.0, passes=10) * ratio
    norms = ratio**2
    margins = np.array([weights[rows[i]].sum() / max(1e-9, np.sqrt(norms[rows[i]].sum())) for i in rest])
    slope, offset = logistic_fit(margins, y[rest])
    return QualityModel(np.stack([weights, norms]), slope, offset)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is good. Null, empty and wordless texts have no n-grams and
    get the score of margin 0; a text's length is not limited."""

    def score(texts: pd.Series) -> pd.Series:
        values, out = texts.tolist(), []
        for piece in pieces(values):
            found, starts = ngram_sets(values[piece])
            of_text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            sums = [np.bincount(of_text, w[found], minlength=len(starts) - 1) for w in np.atleast_2d(model.weights)]
            margins = sums[0] / np.sqrt(np.maximum(sums[-1], 1e-18))
            out.append(1 / (1 + np.exp(-(model.slope * margins + model.offset))))
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return F.pandas_udf(score, "double")(text.cast("string"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from the labelled documents outside one of four id
    buckets, which is held out. A score of 0.7 or more predicts a good text."""
    docs = read(spark, tables, "documents")
    held_out = F.coalesce(bucket(F.col("doc_id"), 4) == 2, F.lit(True))
    labels = read(spark, tables, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = train_quality(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
