"""Predict a text's language from its words, and from shorter and shorter letter groups of unknown words.

A known word counts with its log frequency in each language.  A word that was
never seen is scored by its groups of four letters, if any of them is known,
else by its groups of three, two or one.  The text's score for a language is
the mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from loanbook.llm.storage import stored
from loanbook.llm.words import returning_memory, slices

LONGEST = 4  # letters in the longest group
UNKNOWN = "und"
UNSEEN = 0.1  # occurrences assumed for what a language never showed
NOT_LETTERS = r"[^\p{L}]+"


@dataclass
class Model:
    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray  # one row per word, one column per language
    groups: np.ndarray  # sorted keys of letter groups, see _groups
    group_scores: np.ndarray


def _groups(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all groups of ``size`` letters, with the number of the word each is in.

    Words are framed by spaces.  A key holds 16 bits for each letter.
    """
    text = "".join(f" {w} " for w in words.to_pylist())
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) & 0xFFFF
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    n = max(len(letters) - size + 1, 0)
    keys = np.zeros(n, np.uint64)
    for i in range(size):
        keys = (keys << np.uint64(16)) | letters[i : i + n]
    inside = word[:n] == word[size - 1 : size - 1 + n]
    if size == 1:
        inside &= letters != 32
    return keys[inside], word[:n][inside]


def _log_frequencies(counts: np.ndarray, total: np.ndarray, distinct: int) -> np.ndarray:
    """Of ``distinct`` items with ``total`` occurrences in each language; a language with few of them gains nothing by it."""
    return np.log((counts + UNSEEN) / (total + UNSEEN * distinct))


def _count_groups(words: DataFrame) -> pa.Table:
    """``size``, ``key``, ``lang`` and ``n``: how often each letter group occurs in ``words`` (``word``, ``lang``, ``count``)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in range(1, LONGEST + 1):
                keys, word = _groups(batch.column("word"), size)
                word = pa.array(word)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), size, np.int32)), pa.array(keys.view(np.int64)),
                                                  batch.column("lang").take(word), batch.column("count").take(word)],
                                                 names=["size", "key", "lang", "n"])

    return (words.select("word", "lang", "count").mapInArrow(returning_memory(split), "size int, key long, lang string, n long")
            .groupBy("size", "key", "lang").agg(F.sum("n").alias("n")).toArrow())


def training_rows(docs: DataFrame, per_language: int, key: str = "doc_id", lang: str = "lang") -> DataFrame:
    """Keys of ``per_language`` rows of each language (all, if fewer), chosen by a hash of the key.

    Only about twice as many rows as are needed get ranked, so a language that
    most documents are in is no burden to the task that ranks it.
    """
    rows = docs.where(F.col(lang).isNotNull()).select(key, lang)
    sizes = rows.groupBy(F.col(lang).alias("_lang")).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.xxhash64(key) / 2.0 ** 64 + 0.5  # evenly spread from 0 to 1
    # One row per language; the model holds something for each of them anyway.
    likely = rows.join(F.broadcast(sizes), F.col(lang) == F.col("_lang")).where(place * F.col("_rows") <= 2 * per_language + 100)
    order = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    return likely.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= per_language).select(key)


def fit(docs: DataFrame, per_language: int = 1500, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """Learn all words and letter groups of the whole texts of at most ``per_language`` rows of each language."""
    chosen = docs.select(key, text, lang).join(training_rows(docs, per_language, key, lang), key, "left_semi")
    words = (chosen.where(F.col(lang).isNotNull())
             .select(F.col(lang).alias("lang"), F.explode(F.split(F.lower(text), NOT_LETTERS)).alias("word"))
             .where("word != ''").groupBy("word", "lang").count())
    words = stored(words, "words")
    known = words.toArrow()
    languages = sorted(known.column("lang").unique().to_pylist())
    names = pa.array(languages, pa.string())
    spelled = known.column("word").combine_chunks().dictionary_encode()
    counts = np.zeros((len(spelled.dictionary), len(languages)))
    counts[spelled.indices.to_numpy(), pc.index_in(known.column("lang"), value_set=names).to_numpy()] = known.column("count").to_numpy()
    word_scores = _log_frequencies(counts, counts.sum(axis=0), len(counts))
    found = _count_groups(words)
    sizes, all_keys, n = (found.column(c).to_numpy() for c in ("size", "key", "n"))
    column = pc.index_in(found.column("lang"), value_set=names).to_numpy()
    keys, scores = [np.zeros(0, np.uint64)], [np.zeros((0, len(languages)))]
    for size in range(1, LONGEST + 1):
        own = sizes == size
        distinct, row = np.unique(all_keys[own].view(np.uint64), return_inverse=True)
        occurrences = np.zeros((len(distinct), len(languages)))
        occurrences[row, column[own]] = n[own]
        keys.append(distinct)
        scores.append(_log_frequencies(occurrences, occurrences.sum(axis=0), len(distinct)))
    keys, scores = np.concatenate(keys), np.concatenate(scores)
    order = np.argsort(keys, kind="stable")
    return Model(languages, spelled.dictionary, word_scores, keys[order], scores[order])


def word_scores(model: Model, words: pa.Array) -> np.ndarray:
    """One row of language scores per distinct word; NaN where nothing in the word is known."""
    row = pc.index_in(words, value_set=model.words)
    scores = np.full((len(words), len(model.languages)), np.nan)
    known = row.is_valid().to_numpy(zero_copy_only=False)
    scores[known] = model.word_scores[row.drop_null().to_numpy(zero_copy_only=False)]
    todo = np.flatnonzero(~known)
    for size in range(LONGEST, 0, -1):
        if not len(todo) or not len(model.groups):
            break
        keys, word = _groups(words.take(pa.array(todo)), size)
        at = np.minimum(np.searchsorted(model.groups, keys), len(model.groups) - 1)
        hit = model.groups[at] == keys
        at, word = at[hit], word[hit]
        n = np.bincount(word, minlength=len(todo))
        sums = np.stack([np.bincount(word, c[at], len(todo)) for c in model.group_scores.T], axis=1)
        found = n > 0
        scores[todo[found]] = sums[found] / n[found, None]
        todo = todo[~found]
    return scores


def _predict(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_LETTERS)
    doc = pc.list_parent_indices(words).to_numpy()
    flat = words.flatten().dictionary_encode()
    word = flat.indices.to_numpy()
    scores = word_scores(model, flat.dictionary)
    real = pc.not_equal(flat.dictionary, "").to_numpy(zero_copy_only=False)
    has_letter = np.bincount(doc[real[word]], minlength=len(texts)) > 0
    usable = (real & ~np.isnan(scores).any(axis=1))[word]
    doc, word = doc[usable], word[usable]
    n = np.bincount(doc, minlength=len(texts))
    # One language after the other: a score of every word for all of them at once would take much memory.
    sums = np.stack([np.bincount(doc, c[word], len(texts)) for c in scores.T], axis=1)
    means = sums / np.maximum(n, 1)[:, None]
    # How likely each language is by the means, sharper the more words there are.
    odds = np.exp((means - means.max(axis=1, keepdims=True)) * np.sqrt(np.maximum(n, 1))[:, None])
    best = np.where(has_letter, odds.argmax(axis=1), -1)
    names = [model.languages[b] if b >= 0 else UNKNOWN for b in best]
    return names, np.where(has_letter, odds.max(axis=1) / odds.sum(axis=1), 0.0)


def predict(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` without ``text`` (unless ``keep_text``), with ``lang_pred`` and ``score`` (0 to 1, how clearly that language leads).

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if the model has learned no language.  Ties go to the first language
    in alphabetical order.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != text)]
    schema = StructType([*(docs.schema[c] for c in kept), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, text):
            if model.languages:
                names, scores = _predict(model, batch.column(text))
            else:
                names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores)],
                                             names=schema.names)

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(returning_memory(run), schema)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the keys that is kept for testing."""
    return F.pmod(F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")), F.lit(parts)) == part
