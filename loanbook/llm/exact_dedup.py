"""Find documents with equal texts by naming their blocks.

The normalised text is cut into fixed-size blocks and each block gets an
integer name; adjacent names are then named in pairs, again and again, until
one name is left for the whole document.  Names are 128-bit integers computed
from the content.  Each level is checked for two different contents under one
name; should that ever happen, the level is named anew with another seed.
Equal identities therefore mean equal texts, not merely equal hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import settled, stored

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column | str) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_name(content: Column, seed: int) -> Column:
    """A 128-bit integer in two halves."""
    return F.struct(F.xxhash64(F.lit(2 * seed), content).alias("high"), F.xxhash64(F.lit(2 * seed + 1), content).alias("low"))


def _named(df: DataFrame, contents: Column, name: Callable[[Column, int], Column]) -> Column:
    """Names of an array of contents, no two different contents under one name."""
    for seed in range(100):
        named = partial(name, seed=seed)
        each = df.select(F.explode(contents).alias("content")).select(named(F.col("content")).alias("name"), "content")
        clash = each.distinct().groupBy("name").count().where("count > 1")
        if clash.isEmpty():
            return F.transform(contents, lambda c: named(c))
    raise RuntimeError("no seed names all blocks apart")


def identities(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES,
               name: Callable[[Column, int], Column] = content_name) -> DataFrame:
    """``docs`` without ``text``, with ``text_sha256`` and ``identity``, equal exactly for equal normalised texts."""
    docs = docs.drop("text_sha256", "identity")
    # A column of its own, so that the text is normalised once and not for every block.
    docs = docs.select(*[c for c in docs.columns if c != text], F.encode(normalised(text), "UTF-8").alias("_content"))
    size = F.octet_length("_content")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(size - 1, F.lit(0)) / block_bytes).cast("int")),
                         lambda i: F.substring("_content", i * block_bytes + 1, F.lit(block_bytes)))
    rows = stored(docs.select(*[c for c in docs.columns if c != "_content"], F.sha2("_content", 256).alias("text_sha256"),
                              size.alias("_bytes"), _named(docs, blocks, name).alias("_names")), "block-names")
    while not (longer := rows.where(F.size("_names") > 1)).isEmpty():
        pairs = F.transform(F.sequence(F.lit(0), F.floor((F.size("_names") - 1) / 2).cast("int")),
                            lambda i: F.to_binary(F.concat_ws(",", *(
                                F.coalesce(F.get("_names", 2 * i + k)[half].cast("string"), F.lit(""))
                                for k in (0, 1) for half in ("high", "low"))), F.lit("utf-8")))
        names = _named(longer, pairs, name)
        rows = stored(rows.withColumn("_names", F.when(F.size("_names") > 1, names).otherwise(F.col("_names"))), "pair-names")
    # The length tells apart texts whose names were joined in different shapes.
    return rows.withColumn("identity", F.struct("_bytes", F.col("_names")[0].alias("name"))).drop("_bytes", "_names")


def duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` without ``text``, with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the smallest key stays (``kept``); a null key
    is larger than any other.  Null and empty texts are equal to each other.
    Rows that repeat key and text count in ``group_size`` and are all kept or
    all dropped.  An empty table gives an empty table.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    rows = stored(identities(docs, text), "identities")
    groups = rows.groupBy("identity").agg(F.min(key).alias("keep_id"), F.count("*").alias("group_size"))
    return (rows.join(groups, "identity").withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id"))).drop("identity"))


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns."""
    kept = settled(docs.sparkSession, lambda: duplicates(docs.select(key, text), key, text).where("kept").select(key, "text_sha256"), "kept")
    named = docs.withColumn("_sha256", F.sha2(F.encode(normalised(text), "UTF-8"), 256))
    one_each = kept.distinct().select(F.col(key).alias("_key"), F.col("text_sha256").alias("_kept"))
    rows = named.join(one_each, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_sha256") == F.col("_kept")), "left_semi")
    if not kept.groupBy(key, "text_sha256").count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates([key, "_sha256"])  # rows that repeat both key and text
    return rows.drop("_sha256")
