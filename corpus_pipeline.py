"""Prepares documents for language-model training, one stored stage after another.

Each stage takes the session, the documents that the stage before it kept and the
folder of the source tables.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bpe, decontamination, language, secrets, simhash
from paddock.llm.rows import stored, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no language: null texts and those without a letter.

    Documents of which none has a usable label teach no language; they are judged by their letters alone.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, name="__language")
    return found.where(F.col("__language.lang") != language.UNDETERMINED).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest doc_id of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    found = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark"), name="__leaks")
    return found.where(F.size("__leaks") == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; ``n_chars`` follows where a text changes."""
    masked = secrets.redact(docs.withColumn("__before", F.col("text")))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("text") != F.col("__before"), length).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = bpe.encode_documents(docs, bpe.read_tokenizer())
    return encoded.select("doc_id", "lang", "source", F.size("tokens.ids").cast("bigint").alias("n_tokens"), "tokens.ids",
                          (F.coalesce("text", F.lit("")) == F.col("tokens.decoded")).alias("decodes"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over all documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
