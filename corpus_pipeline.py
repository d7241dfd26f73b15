"""Turn a table of documents into packed training sequences.

Stages, each a function of the session, the documents so far and the folder of tables: keep texts in
a known language, remove passages that other documents repeat, keep one of each group of near
duplicates, mix the sources to their weights, and pack the result into sequences. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.language import UNDETERMINED, identify, train_languages
from authlens.llm.line_chunks import remove_repeated_passages
from authlens.llm.mixing import mixed_texts
from authlens.llm.packing import default_tokenizer, pack
from authlens.llm.simhash import without_near_duplicates
from authlens.llm.text import free_name, read
from authlens.session import new_work_dir

# Share of a text's letters that must be in recognised languages, one or several.
KNOWN_LANGUAGES = 0.5


def recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted again for changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in recognised languages; the main one fills in a missing ``lang``."""
    model = train_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    name = free_name(docs, "language")
    found = identify(docs, model, name=name)
    kept = found.where((F.col(name)["lang"] != UNDETERMINED) & (F.col(name)["known"] >= KNOWN_LANGUAGES))
    return kept.withColumn("lang", F.coalesce(F.col("lang"), F.col(name)["lang"])).select(*docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return recounted(remove_repeated_passages(docs), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mix of all sources, in the order in which they interleave."""
    return recounted(mixed_texts(docs), docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of token ids, with the pieces of documents they consist of."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("passage deduplication", distinct_passages),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", weighted_sources),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables. Each stage's result is written under
    the session's checkpoint folder and read by the next."""
    folder, docs = new_work_dir(spark, "corpus"), read(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
