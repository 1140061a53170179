"""One job per operator over a folder of Parquet tables, each a function of (spark, folder).

The jobs run an operator over its whole table and return, for every row, what
it decided, with digests in place of long texts and id lists.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm import (chat, exact_dedup, html_text, language, near_dedup, packing, periodic_runs, quality, secret_scan,
                          sentencepiece_bpe, substring_dedup, vector_search)
from loanbook.llm.storage import stored


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _sha256(text) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = language.held_out("doc_id", 4, 2)
    model = language.fit(docs.where(~held_out))
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def sequence_packing(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document goes among training sequences of 2048 tokens."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    pieces = packing.tokenize(docs, _tokenizer("word_bpe_49k.json"))
    checked = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the group of near duplicates it belongs to."""
    return near_dedup.near_duplicates(_table(spark, base, "documents").select("doc_id", "text"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return exact_dedup.duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document has too."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, keep_text=False)


def chat_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows (``conv_id``, ``turn``, ``role``, ``text``) and sum up what the output says.

    Turns answer each other in the order of ``turn`` (nulls first, ties by
    role and text), so every conversation is a tree with one branch.  Rows
    with a null ``conv_id`` are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # A struct equals another one with the same null in it, so null keys meet in joins.
    numbered = stored(rows.select(F.struct("conv_id").alias("tree"), "role", "text", F.row_number().over(order).alias("message")), "turns")
    messages = numbered.select("tree", "message", F.lit(0.0).alias("score"), F.nullif(F.col("message") - 1, F.lit(0)).alias("parent"))
    formatted = chat.format_turns(chat.branches(messages).join(numbered, ["tree", "message"]))
    read = chat.read_turns(formatted.select("tree.conv_id", "position", "formatted", "loss_start", "loss_end"))
    return (read.select("conv_id", "position", "role", "text", "loss", F.length("formatted").alias("chars"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
                _conversation_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order; holds digests only, never a whole conversation."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, turns, loss, n, lost, chars = None, hashlib.sha256(), hashlib.sha256(), 0, 0, 0

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["conv_id"] != current:
                if n:
                    done.append((current, n, turns.hexdigest(), lost, loss.hexdigest(), chars))
                current, turns, loss, n, lost, chars = row["conv_id"], hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            turns.update(f"{row['role']}\n{row['text']}\n".encode())
            learned = row["loss"] or ""
            loss.update(learned.encode())
            n, lost, chars = n + 1, lost + len(learned), chars + row["chars"]
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])
    if n:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (current, n, turns.hexdigest(), lost, loss.hexdigest(), chars)))])


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best inner products of every fiftieth vector among all others."""
    vectors = _table(spark, base, "embeddings").select("vec_id", "embedding")
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from learning."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    held_out = language.held_out("doc_id", 3, 1)
    model = quality.fit(docs, _table(spark, base, "labels").where(~held_out))
    return quality.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, base, "pages").select("page_id", "url", "html")
    return html_text.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def sentencepiece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = _tokenizer("piece_bpe_32k.model")
    encoded = sentencepiece_bpe.encode(_table(spark, base, "documents").select("doc_id", "text"), path).drop("text")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.encode(F.array_join(F.col("ids").cast("array<string>"), " "), "UTF-8"), 256).alias("ids_sha256"),
                          _sha256(sentencepiece_bpe.decoder(path)("ids")).alias("decoded_sha256"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """For every document (``doc_id``, ``text``), its periodic runs of words and what is left without their repetitions."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # Exponents are compared as fractions; the runs are in order, so the first of equal ones stays.
    none = F.lit(None).cast(periodic_runs.RUN)
    stronger = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", F.aggregate("runs", none, stronger))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    _sha256(F.array_join(lines, "")).alias("runs_sha256"), _sha256(F.col("text")).alias("collapsed_sha256")))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Passwords, keys and tokens in every document: how many of the broad kinds, and where all of them are."""
    found = secret_scan.find_secrets(_table(spark, base, "documents").select("doc_id", "text")).drop("text")
    broad = ["assign", "access", "hex"]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, broad), _sha256(places(F.filter("secrets", lambda s: s["kind"].isin(broad)))).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))
