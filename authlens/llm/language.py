"""Identify languages, also of texts that mix them.

Every word gets a score per language: the log probability of its character trigrams. Its script
narrows the candidates to the languages written in that script. A Viterbi pass over the words of
a text then labels spans: going on in another language costs a fixed penalty, so that a single
foreign-looking word doesn't open a span of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.arrays import Texts, as_arrays, ngrams, pieces
from authlens.llm.sampling import bucket, sample_by_label
from authlens.llm.text import read

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 16  # trigrams are counted in 2^16 buckets
UNDETERMINED = "und"
# First code points of ranges with one script each (Unicode blocks, merged where neighbours share a script).
SCRIPTS = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Indic",
    0x0E00: "Thai and Lao",
    0x0F00: "Tibetan and Burmese",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD7B0: "other",
    0xF900: "Han",
    0xFB00: "other",
    0x20000: "Han",
}


@dataclass
class LanguageModel:
    """``scores`` [trigram bucket, language], ``written`` [script, language]: which languages use
    a script."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


def script_of(codes: np.ndarray) -> np.ndarray:
    """Number of the script of each code point."""
    names = sorted(set(SCRIPTS.values()))
    numbers = np.array([names.index(name) for name in SCRIPTS.values()])
    return numbers[np.searchsorted(np.array(list(SCRIPTS)), codes, side="right") - 1]


def letter_trigrams(texts: Texts) -> np.ndarray:
    """Hash of each letter with its two neighbours; anything but a letter counts as one sign."""
    signs = np.where(texts.letter, texts.codes, 0)
    return ngrams(np.concatenate([[0], signs, [0]]), 3, BITS)[texts.letter]


def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram and script counts (``n`` by ``place``) for each language in a partition."""
    scripts = len(set(SCRIPTS.values()))
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for label, texts in batch.groupby("label")["text"]:
            own = counts.setdefault(label, np.zeros((1 << BITS) + scripts, dtype=np.int64))
            values = texts.tolist()
            for piece in pieces(values):
                arrays = as_arrays(values[piece])
                own[: 1 << BITS] += np.bincount(letter_trigrams(arrays), minlength=1 << BITS)
                letters = np.bincount(arrays.codes[arrays.letter])
                used = np.flatnonzero(letters)
                np.add.at(own[1 << BITS :], script_of(used), letters[used])
    for label, own in counts.items():
        at = np.union1d(np.flatnonzero(own), [0])  # a language without a letter has a row too
        yield pd.DataFrame({"label": label, "place": at, "n": own[at]})


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Fit a model on all rows of ``texts`` (``text``, and its language as ``label``). Without any, the
    model knows no language."""
    known = texts.select(F.col("text").cast("string").alias("text"), F.col("label").cast("string").alias("label"))
    found = known.mapInPandas(count_trigrams, "label string, place int, n long")
    found = found.groupBy("label", "place").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(set(found["label"]))
    counts = np.zeros(((1 << BITS) + len(set(SCRIPTS.values())), len(languages)))
    counts[found["place"].to_numpy(dtype=int), [languages.index(label) for label in found["label"]]] = found["n"]
    trigrams, scripts = counts[: 1 << BITS], counts[1 << BITS :]
    if languages:
        trigrams = np.log((trigrams + 0.5) / (trigrams.sum(axis=0) + 0.5 * (1 << BITS)))
        trigrams -= trigrams.max(axis=1, keepdims=True)
    return LanguageModel(languages, trigrams.astype(np.float32), scripts > 0.01 * scripts.sum(axis=0))


def train_languages(docs: DataFrame, labels: DataFrame, label_rows: int = 5_000) -> LanguageModel:
    """Fit a model on at most ``label_rows`` documents of each label (``labels``: ``doc_id``, ``label``),
    so that rare languages are learned too. Without any, the model knows no language."""
    return fit_languages(sample_by_label(docs, labels, label_rows).select("text", "label").repartition(8))


def word_scores(model: LanguageModel, texts: Texts, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Score of each word [word, language]. A word whose script no language uses says nothing."""
    if not len(begins):
        return np.zeros((0, len(model.languages)))
    first = np.cumsum([0, *(ends - begins)[:-1]])
    scores = np.add.reduceat(model.scores.take(letter_trigrams(texts), axis=0), first, axis=0).astype(np.float64)
    written = model.written[script_of(texts.codes[begins])]
    scores[~written] = -1000.0
    scores[~written.any(axis=1)] = 0.0
    return scores


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word of one text, if each change of language costs ``penalty``."""
    best, back = scores[0].copy(), np.empty(scores.shape, dtype=np.int64)
    own = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = best.argmax()
        switched = best[top] - penalty
        back[i] = np.where(best < switched, top, own)
        best = np.maximum(best, switched) + scores[i]
    path = np.empty(len(scores), dtype=np.int64)
    path[-1] = best.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def label_words(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels for the words of many texts; text ``i`` has words ``firsts[i]`` up to
    ``firsts[i + 1]``.

    Most texts have one language, which shows without the word by word pass. A path through ``n``
    runs of words in other languages changes at least ``n - 1`` times, and a single run over the whole
    text can't beat the main language. So if no run speaks for another language by half the penalty
    or more, no change can pay.
    """
    lengths = np.diff(firsts)
    full = np.flatnonzero(lengths)
    if not len(full):
        return np.zeros(0, dtype=np.int64)
    totals = np.add.reduceat(scores, firsts[full], axis=0)
    main = np.repeat(totals.argmax(axis=1), lengths[full])
    lead = np.cumsum(scores - scores[np.arange(len(scores)), main][:, None], axis=0)
    before = np.concatenate([np.zeros((1, scores.shape[1])), lead])
    changes = np.zeros(len(full), dtype=bool)
    text = np.repeat(np.arange(len(full)), lengths[full])
    for language in range(scores.shape[1]):
        # Texts are set apart by more than any lead, so each running minimum starts anew.
        apart = (np.ptp(before[:, language]) + 1.0) * text
        lowest = np.minimum.accumulate(before[:-1, language] - apart) + apart
        changes |= np.maximum.reduceat(lead[:, language] - lowest, firsts[full]) > penalty / 2 - 1e-6
    labels = main
    for i in np.flatnonzero(changes):
        words = slice(firsts[full[i]], firsts[full[i]] + lengths[full[i]])
        labels[words] = viterbi(scores[words], penalty)
    return labels


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 20.0, name: str = "language") -> DataFrame:
    """Add a struct, called ``name``, to ``docs`` (any other columns, among them ``text``).

    It holds ``lang`` (the language of most letters), ``score`` (its share of the letters that are
    in a script the model knows), ``known`` (the share of letters in such scripts, whatever the
    language) and ``spans`` (``lang``, ``start``, ``end`` in code points, in order). Texts without a letter, null ones included, get ``und``, score 0 and no spans, as do
    all if the model knows no language. A tie goes to the first language in code point order.
    """

    def label(texts: pd.Series) -> pd.DataFrame:
        values, out = texts.tolist(), []
        for piece in pieces(values):
            arrays = as_arrays(values[piece])
            begins, ends, firsts = arrays.words()
            if not model.languages:
                begins, ends, firsts = begins[:0], ends[:0], firsts * 0
            labels = label_words(word_scores(model, arrays, begins, ends), firsts, penalty)
            letters = (ends - begins).astype(float)
            known = model.written.any(axis=1)[script_of(arrays.codes[begins])]
            new = np.ones(len(labels), dtype=bool)
            new[1:] = labels[1:] != labels[:-1]
            new[firsts[:-1][np.diff(firsts) > 0]] = True
            opened = np.flatnonzero(new)
            closed = np.append(opened[1:], len(labels)) - 1
            of_text = np.searchsorted(opened, firsts)
            for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
                if a == b:
                    out.append((UNDETERMINED, 0.0, 0.0, []))
                    continue
                shares = np.bincount(labels[a:b], letters[a:b] + 0.0, minlength=len(model.languages))
                sure = np.bincount(labels[a:b], letters[a:b] * known[a:b], minlength=len(model.languages))
                main = int(shares.argmax())
                spans = [
                    (model.languages[labels[opened[k]]], int(begins[opened[k]] - arrays.starts[i]), int(ends[closed[k]] - arrays.starts[i]))
                    for k in range(of_text[i], of_text[i + 1])
                ]
                out.append((model.languages[main], float(sure[main] / shares.sum()), float(sure.sum() / shares.sum()), spans))
        return pd.DataFrame(out, columns=["lang", "score", "known", "spans"])

    kind = "lang string, score double, known double, spans array<struct<lang:string,start:long,end:long>>"
    # Marked so that the optimizer doesn't repeat it in every filter and column that reads the struct.
    labelled = F.pandas_udf(label, kind).asNondeterministic()
    return docs.withColumn(name, labelled(F.col("text").cast("string")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside one of four
    id buckets, which is held out."""
    docs = read(spark, tables, "documents")
    held_out = F.coalesce(bucket(F.col("doc_id"), 4) == 2, F.lit(True))
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    found = identify(docs.select("doc_id", "text"), train_languages(docs, labels))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )
