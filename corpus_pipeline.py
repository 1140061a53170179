"""From raw documents to packed training sequences, in five stages.

``documents`` has the columns ``doc_id`` and ``text`` and any others.  Each
stage is a function of (spark, docs, folder); its result is stored and read
back as the next stage's input, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import exact_dedup, language, near_dedup, packing, substring_dedup
from loanbook.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language: those without any letter go.

    Languages are learned from the column ``lang``; without it, or without any
    value there, every text with a letter stays.
    """
    if "lang" not in docs.columns or not (model := language.fit(docs)).languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns go in a struct, so that none of them is taken for a prediction; each text is sent once.
    rows = language.predict(docs.select(F.struct("*").dropFields("text").alias("row"), "text"), model, keep_text=True)
    columns = ["text" if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.where(F.col("lang_pred") != language.UNKNOWN).select(*columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too."""
    rest = substring_dedup.remove_repeats(docs).select(docs.columns)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rest


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(stored(packing.tokenize(docs.select("doc_id", "text"), path), "pieces"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
