"""Score toxicity with a small convolutional text classifier.

A word's embedding is the sum of those of two hashes: of the word and of its first letters, so that
inflected forms are known too. Filters one, two and three words wide slide over the text, each
keeps its largest response, and a logistic unit weighs those. The network learns from all labelled
documents: they are dealt out to blocks, each block improves a copy of the network by itself, and
the mean of the changes goes into the next pass. Languages differ in how strongly the same filters
respond, so each language gets its own threshold, and a score of 0.5 stands for the threshold of the
text's own language, which is recognised from the text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.arrays import as_arrays, mixed, pieces, word_hashes
from authlens.llm.language import LanguageModel, fit_languages, word_scores
from authlens.llm.sampling import bucket
from authlens.llm.text import read

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS, SIZE, WIDTHS, FILTERS = 16, 16, (1, 2, 3), 8
STEM = 4  # letters
BLOCK_TEXTS, BLOCK_CHARACTERS = 8_192, 1 << 25  # about so many at most; more texts make more blocks
PASSES = 6
UNIT = 1 << 16  # changes are added up as whole multiples of 1 / UNIT, so that their order doesn't matter


@dataclass
class ToxicityModel:
    """``words`` [hash, size]; ``filters`` by width [width, size, filter]; ``bias`` of the
    filters and ``out`` weights, last the offset; ``thresholds`` (in log odds) by language, last
    for texts without one."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    languages: LanguageModel
    thresholds: np.ndarray


def text_words(values: list[str | None], languages: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of each word, for its place in the embeddings, the first word of each text (one
    entry more), and the number of each text's language."""
    texts = as_arrays(values)
    begins, ends, firsts = texts.words()
    main = np.full(len(values), len(languages.languages))
    if languages.languages and len(begins):
        full = np.flatnonzero(np.diff(firsts))
        totals = np.add.reduceat(word_scores(languages, texts, begins, ends), firsts[full], axis=0)
        main[full] = totals.argmax(axis=1)
    stem = np.full(len(begins), 7, dtype=np.uint64)
    for i in range(STEM):
        at = np.minimum(begins + i, ends - 1)
        stem = stem * np.uint64(0x100000001B3) + np.where(begins + i < ends, texts.codes[at], 0).astype(np.uint64)
    return np.column_stack([word_hashes(texts, begins, ends, BITS), (1 << BITS) + mixed(stem, BITS)]), firsts, main


def responses(model: ToxicityModel, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter in each text, and the word at which it begins. A text that
    is shorter than a filter, or has no words, responds with 0."""
    texts = len(firsts) - 1
    best, where = np.zeros((texts, len(model.bias))), np.full((texts, len(model.bias)), -1)
    lengths, embedded = np.diff(firsts), model.words.take(words[:, 0], axis=0) + model.words.take(words[:, 1], axis=0)
    for k, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
        full = np.flatnonzero(lengths >= width)
        if not len(full):
            continue
        size = len(words) - width + 1
        # The sum runs over the filter's words; a place that would run into the next text is void.
        sums = np.full((size + 1, FILTERS), -np.inf, dtype=embedded.dtype)
        sums[:-1] = sum(embedded[i : i + size] @ weights[i] for i in range(width))
        for i in range(1, width):
            at = firsts[1:] - i
            sums[at[(at >= 0) & (at < size)]] = -np.inf
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        edges = np.column_stack([firsts[full], firsts[full + 1] - width + 1]).ravel()
        top = np.maximum.reduceat(sums, edges, axis=0)[::2]
        best[full, own] = top
        if len(full) <= 64:  # a training batch also needs the places
            for i in full:
                where[i, own] = firsts[i] + sums[firsts[i] : firsts[i + 1] - width + 1].argmax(axis=0)
    return np.where(best + model.bias > 0, best + model.bias, 0.0) * (lengths[:, None] > 0), where


def log_odds(model: ToxicityModel, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return responses(model, words, firsts)[0] @ model.out[:-1] + model.out[-1]


def fit_network(model: ToxicityModel, rows: list[np.ndarray], y: np.ndarray, seed: int, rate: float = 0.02) -> None:
    """One pass of Adam on the logistic loss, 32 texts at a time. Only the words at which a filter
    responds most have a gradient."""
    moments, step, decay = {}, 0, 1e-4

    def update(name: str, values: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
        if name not in moments:
            moments[name] = np.zeros_like(values), np.zeros_like(values)
        first, second = moments[name]
        first[at] += 0.1 * (gradient - first[at])
        second[at] += 0.01 * (gradient**2 - second[at])
        size = np.sqrt(second[at] / (1 - 0.99**step)) + 1e-8
        values[at] -= rate * (first[at] / (1 - 0.9**step) / size + decay * values[at])

    shuffled = np.random.default_rng(seed).permutation(len(rows))
    for k in range(0, len(rows), 32):
        batch, step = shuffled[k : k + 32], step + 1
        words = np.concatenate([rows[i] for i in batch])
        firsts = np.cumsum([0, *(len(rows[i]) for i in batch)])
        active, where = responses(model, words, firsts)
        error = (1 / (1 + np.exp(-(active @ model.out[:-1] + model.out[-1]))) - y[batch]) / len(batch)
        back = error[:, None] * model.out[:-1] * (active > 0)
        touched, changes = [], []
        for j, width in enumerate(WIDTHS):
            own, weights = slice(j * FILTERS, (j + 1) * FILTERS), model.filters[j]
            text, unit = np.nonzero((where[:, own] >= 0) & (back[:, own] != 0))
            slope, at = back[:, own][text, unit], where[:, own][text, unit]
            gradient = np.zeros_like(weights)
            slopes = slope[:, None] * (unit[:, None] == np.arange(FILTERS))
            for i in range(width):
                ids = words[at + i]
                gradient[i] = model.words[ids].sum(axis=1).T @ slopes
                touched.append(ids.ravel())
                changes.append(np.repeat(slope[:, None] * weights[i].T[unit], 2, axis=0))
            update(f"filters{j}", weights, gradient)
        update("out", model.out, np.append(error @ active, error.sum()))
        update("bias", model.bias, back.sum(axis=0))
        ids = np.concatenate(touched)
        if len(ids):
            order = np.argsort(ids, kind="stable")
            found, first = np.unique(ids[order], return_index=True)
            update("words", model.words, np.add.reduceat(np.concatenate(changes)[order], first, axis=0), found)


def weight_rows(model: ToxicityModel) -> np.ndarray:
    """All weights of the network in rows of ``SIZE``; the embeddings come first."""
    flat = np.concatenate([part.ravel() for part in (model.words, *model.filters, model.bias, model.out)], dtype=np.float64)
    return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)


def set_weights(model: ToxicityModel, rows: np.ndarray) -> None:
    """The reverse of ``weight_rows``."""
    flat, at = rows.ravel(), 0
    for part in (model.words, *model.filters, model.bias, model.out):
        part[...] = flat[at : at + part.size].reshape(part.shape)
        at += part.size


def word_rows(words: list[bytes]) -> list[np.ndarray]:
    """The two hashes of each word of each text, from their stored form."""
    return [np.frombuffer(own, dtype=np.uint16).reshape(-1, 2) + np.array([0, 1 << BITS]) for own in words]


def collect_words(languages: LanguageModel):
    """Hashes of each text's words, 16 bits each, and the number of its language."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["text"].tolist()
            for piece in pieces(values):
                words, firsts, main = text_words(values[piece], languages)
                words = words.astype(np.uint16)  # the second hash loses its offset
                own = [words[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
                yield batch.iloc[piece].drop(columns="text").assign(main=main, words=own)

    return collect


def text_blocks(docs: DataFrame, labels: DataFrame, languages: LanguageModel, blocks: int) -> DataFrame:
    """The words (``words``), classes (``toxic``) and languages (``main``) of all labelled documents,
    dealt out to ``blocks`` by their ids. Of each block, a fifth of the documents is in a row of its own,
    marked ``aside``."""
    dealt = docs.join(labels, "doc_id").select(
        F.pmod(F.xxhash64(F.lit(42), "doc_id"), F.lit(blocks)).cast("int").alias("block"),
        (F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(5)) == 0).alias("aside"),
        "toxic",
        "text",
    )
    found = dealt.mapInPandas(collect_words(languages), "block int, aside boolean, toxic int, main int, words binary")
    texts = F.sort_array(F.collect_list(F.struct("words", "toxic", "main"))).alias("texts")  # the same order in every run
    return found.groupBy("block", "aside").agg(texts).select("aside", "texts.words", "texts.toxic", "texts.main")


def mean_changes(blocks: DataFrame, model: ToxicityModel, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Let each block improve the network by itself. Returns the rows of weights that changed, and
    the mean change of each over the blocks that changed it."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = weight_rows(model)
        for batch in batches:
            for words, toxic in zip(batch["words"], batch["toxic"]):
                own = deepcopy(model)
                fit_network(own, word_rows(words), np.asarray(toxic, dtype=float), seed)
                changes = np.rint((weight_rows(own) - before) * UNIT).astype(np.int64)
                at = np.flatnonzero(changes.any(axis=1))
                yield pd.DataFrame(changes[at], columns=names).assign(row=at)

    names = [f"change{i}" for i in range(SIZE)]
    changed = blocks.select("words", "toxic").mapInPandas(fit, ", ".join(f"{name} long" for name in [*names, "row"]))
    found = changed.groupBy("row").agg(F.count(F.lit(1)).alias("n"), *(F.sum(name).alias(name) for name in names)).toArrow()
    sums = np.column_stack([found[name].to_numpy() for name in names])
    return found["row"].to_numpy(), sums / UNIT / found["n"].to_numpy()[:, None]


def best_threshold(counts: pd.DataFrame) -> float:
    """The log odds at which the fewest texts land on the wrong side; between its neighbours.
    ``counts`` has the number of ``clean`` and ``toxic`` texts by ``odds``. Without texts of both classes it is 0."""
    counts = counts.groupby("odds")[["clean", "toxic"]].sum().sort_index()
    if not counts["clean"].any() or not counts["toxic"].any():
        return 0.0
    odds, clean, toxic = counts.index.to_numpy(), counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    k = np.flatnonzero(wrong == wrong.min())
    k = int(k[len(k) // 2])
    return float(odds[min(k, len(odds) - 1)] + odds[max(k - 1, 0)]) / 2


def odds_counts(blocks: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """Number of clean and toxic texts by language and log odds, these to two decimals."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, toxic, main in zip(batch["words"], batch["toxic"], batch["main"]):
                rows = word_rows(words)
                odds = log_odds(model, np.concatenate(rows), np.cumsum([0, *map(len, rows)]))
                yield pd.DataFrame({"main": main, "hundredths": np.rint(odds * 100).astype(np.int64), "toxic": toxic})

    found = blocks.select("words", "toxic", "main").mapInPandas(score, "main int, hundredths long, toxic int")
    sums = found.groupBy("main", "hundredths").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"))
    return sums.toArrow().to_pandas().assign(odds=lambda x: x["hundredths"] / 100)


def train_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Fit a model on all labelled documents (``labels``: ``doc_id`` and ``label``, 1 for toxic texts):
    the network on four fifths of them, the thresholds on the others. If one class is missing, every
    text gets the same score on that class's side."""
    start, units = np.random.default_rng(3), FILTERS * len(WIDTHS)
    model = ToxicityModel(
        start.normal(0, 0.1, (2 << BITS, SIZE)).astype(np.float32),
        [start.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.zeros(units),
        np.append(start.normal(0, 0.3, units), -1.0),
        languages,
        np.zeros(len(languages.languages) + 1),
    )
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    labels = labels.where(F.col("label").isNotNull()).select("doc_id", (F.col("label").cast("int") == 1).cast("int").alias("toxic"))
    labels = labels.hint("merge")  # there may be too many to broadcast
    sizes = docs.select("doc_id", F.length("text").alias("size")).join(labels, "doc_id")
    texts, toxic, characters = sizes.agg(F.count(F.lit(1)), F.sum("toxic"), F.sum("size")).first()
    if not toxic or toxic == texts:
        model.out[:] = 0.0
        model.out[-1] = 3.0 if toxic else -3.0
        return model
    number = 1 + max(texts // BLOCK_TEXTS, (characters or 0) // BLOCK_CHARACTERS)
    blocks = text_blocks(docs, labels, languages, number).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for seed in range(PASSES):
            at, changes = mean_changes(blocks.where(~F.col("aside")), model, seed)
            rows = weight_rows(model)
            rows[at] += changes
            set_weights(model, rows)
        counts = odds_counts(blocks.where("aside"), model)
    finally:
        blocks.unpersist()
    overall = best_threshold(counts)
    for i in range(len(model.thresholds)):
        own = counts[counts["main"] == i]
        few = own[["clean", "toxic"]].to_numpy().sum() < 50 or not own["clean"].any() or not own["toxic"].any()
        model.thresholds[i] = overall if few else best_threshold(own)
    return model


def toxicity_score(text, model: ToxicityModel):
    """Score (0 to 1) of a text's toxicity; 0.5 is the threshold of its language. Null, empty and
    wordless texts respond to no filter and get the network's offset. Texts count as a whole,
    whatever their length."""

    def score(texts: pd.Series) -> pd.Series:
        values, out = texts.tolist(), []
        for piece in pieces(values):
            words, firsts, main = text_words(values[piece], model.languages)
            out.append(1 / (1 + np.exp(model.thresholds[main] - log_odds(model, words, firsts))))
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return F.pandas_udf(score, "double")(text.cast("string"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled documents outside one of five id
    buckets, which is held out. A score of 0.5 or more predicts a toxic text."""
    docs = read(spark, tables, "documents")
    held_out = F.coalesce(bucket(F.col("doc_id"), 5) == 0, F.lit(True))
    languages = fit_languages(docs.where(~held_out & F.col("lang").isNotNull()).select("text", F.col("lang").alias("label")))
    labels = read(spark, tables, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs, labels, languages)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
