"""Find collocations: phrases that occur far more often than the counts of their parts predict.

Texts are split into segments at ``. , ; : ! ?`` and line breaks, and segments into words at spaces
and tabs, with A-Z lowercased. A phrase is a sequence of consecutive words within a segment, and
overlapping occurrences are counted. All counts are exact and per language. Phrase counts come from
the suffix trees in `wordvote.llm.suffix_trees`; the remaining steps are joins on frequent phrases.

Malformed rows are handled as described in `wordvote.llm.documents`, and a null ``lang`` becomes
`UNKNOWN_LANGUAGE`. A language with no frequent phrases produces no rows, as does an empty input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.bloom import BloomFilter
from wordvote.llm.documents import select_document_texts
from wordvote.llm.suffix_trees import LEAVES_PER_GROUP, count_phrases
from wordvote.llm.words import TokenizedWords, split_words, hash_bytes, mix64
from wordvote.operators.checkpoints import materialize, measure, releasing_shuffles
from wordvote.operators.lookup import Lookup
from wordvote.operators.ranking import top_n_per_group
from wordvote.ragged import Ragged, lengths_to_offsets, concat_ranges
from wordvote.tasks import Columns, map_chunks

UNKNOWN_LANGUAGE = "und"
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

# Larger chunks contain more repeated words, so fewer partial counts are shuffled.
_CHUNK_BYTES = 2**23
_IS_PHRASE_DELIMITER = bytes(chr(byte) in PHRASE_DELIMITERS for byte in range(256))


@dataclass(frozen=True)
class Settings:
    """Thresholds for selecting candidate phrases and dropping those subsumed by a longer one.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped
    if a longer candidate that contains it occurs at least ``covered_percent`` percent as often.
    ``leaves_per_group`` is the per-task memory budget and does not affect the result.
    """

    min_count: int = 100
    max_words: int = 5
    covered_percent: int = 100
    leaves_per_group: int = LEAVES_PER_GROUP

    def __post_init__(self):
        if self.min_count < 1 or not 2 <= self.max_words < 256:
            raise ValueError(
                "min_count must be at least 1, and max_words from 2 to 255"
            )


def find_collocations(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return one row per retained candidate: lang, phrase, a, l, r, n and score.

    ``docs`` needs doc_id, text and lang. ``a`` is the phrase count and ``n`` is the total word count
    of its language. Splitting the phrase in two gives the counts ``l`` and ``r`` of the parts, and
    the score floor(1000 * a * n / (l * r)). The lowest-scoring split is used, with ties going to the
    earliest. The arithmetic is exact.
    """
    texts = select_document_texts(
        docs, F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    )
    with releasing_shuffles(docs.sparkSession):
        words, n_words, totals = _find_frequent_words(texts, settings.min_count)
        frequent = docs.sparkSession.sparkContext.broadcast(
            BloomFilter.of(words, n_words)
        )
        limits = settings.max_words, settings.min_count, settings.leaves_per_group
        extract_runs = partial(_runs, frequent=frequent)
        phrases = materialize(count_phrases(texts, extract_runs, words, *limits))
    counts = phrases.unionByName(words.select(F.array("key").alias("keys"), "n"))
    retained = _drop_subsumed_phrases(phrases, settings).withColumnRenamed("n", "a")
    return _score_weakest_splits(
        materialize(totals.join(_with_phrase_text(retained, words))), counts
    )


def top_collocations(collocations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` per language by score, then a, then phrase, with a 1-based ``rank``."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = top_n_per_group(collocations, ["lang"], order, count, "rank")
    return ranked.select(
        "lang", F.col("rank").cast("long"), *collocations.drop("lang").columns
    )


def _extract_keyed_words(batch: pa.RecordBatch) -> tuple[TokenizedWords, np.ndarray]:
    """Tokenize a batch and return its words, each with a nonzero, language-specific hash key."""
    words = split_words(batch["text"], PHRASE_DELIMITERS + " \t")
    langs = Ragged.from_binary(batch["lang"])
    lang_hashes = mix64(hash_bytes(langs.values, langs.offsets[:-1], langs.offsets[1:]))
    keys = mix64(words.hashes.values + np.repeat(lang_hashes, words.hashes.lengths))
    return words, np.maximum(keys, np.uint64(1))


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, keys = _extract_keyed_words(batch)
    codes, unique_keys = pd.factorize(keys)
    example_idx = np.empty(len(unique_keys), np.int64)
    example_idx[codes] = np.arange(len(codes))
    starts = words.starts[example_idx]
    lengths = (words.ends - words.starts)[example_idx]
    word_bytes = words.letters.values[concat_ranges(starts, lengths)]
    return {
        "key": unique_keys.view(np.int64),
        "lang": batch["lang"].take(words.hashes.rows[example_idx]),
        "word": Ragged(word_bytes, lengths_to_offsets(lengths)).to_binary(),
        "n": np.bincount(codes),
    }


def _find_frequent_words(
    texts: DataFrame, min_count: int
) -> tuple[DataFrame, int, Lookup]:
    """Return the frequent words (key, lang, word, n), their count, and per-language word totals."""
    schema = "key long, lang string, word binary, n long"
    partial_counts = map_chunks(texts, _count_words, schema, n_bytes=_CHUNK_BYTES)
    words = partial_counts.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
    # Rare words are needed only for the totals, so collapse them into one row per language.
    is_frequent = F.col("n") >= min_count
    masked_cols = (
        F.when(is_frequent, F.col(name)).alias(name) for name in ("key", "word")
    )
    words = words.groupBy("lang", *masked_cols).agg(F.sum("n").alias("n"))
    words, metrics = measure(words, n_frequent=F.count("key"))
    totals = Lookup.of(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    return words.where(F.isnotnull("key")), metrics["n_frequent"], totals


def _runs(batch: pa.RecordBatch, frequent: Broadcast) -> Ragged:
    """Split the word keys into runs at segment boundaries and at words the Bloom filter rejects."""
    words, keys = _extract_keyed_words(batch)
    delimiter_mask = (
        Ragged.from_binary(batch["text"])
        .values.tobytes()
        .translate(_IS_PHRASE_DELIMITER)
    )
    maybe_frequent = frequent.value.may_hold(keys)
    is_run_start = np.append(~maybe_frequent, True)
    is_run_start[words.hashes.offsets] = True
    is_run_start[
        np.searchsorted(
            words.starts, np.flatnonzero(np.frombuffer(delimiter_mask, bool))
        )
    ] = True
    return Ragged(keys, np.flatnonzero(is_run_start)).where(maybe_frequent)


def _drop_subsumed_phrases(phrases: DataFrame, settings: Settings) -> DataFrame:
    """Return the phrases (keys, n) that are not subsumed by a longer phrase."""
    size = F.size("keys")
    slices = (
        F.when(
            (length < size) & (start + length <= size),
            F.slice("keys", start + 1, length),
        )
        for length in range(2, settings.max_words + 1)
        for start in range(settings.max_words - length + 1)
    )
    subphrase = F.explode(F.array_compact(F.array(*slices)))
    subphrases = phrases.select(subphrase.alias("keys"), F.col("n").alias("longer"))
    grouped = phrases.unionByName(subphrases, allowMissingColumns=True).groupBy("keys")
    max_counts = grouped.agg(F.max("n").alias("n"), F.max("longer").alias("longer"))
    below_threshold = 100 * _to_decimal(
        "longer"
    ) < settings.covered_percent * _to_decimal("n")
    return max_counts.where(F.isnull("longer") | below_threshold).drop("longer")


def _with_phrase_text(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add each phrase's ``lang``, and its words joined by spaces as ``phrase``."""
    exploded = phrases.select("*", F.posexplode("keys").alias("place", "key"))
    with_words = Lookup.of(words.drop("n"), "key").join(exploded)
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    phrase = F.array_join(ordered_words.cast("array<string>"), " ")
    return with_words.groupBy("lang", *phrases.columns).agg(phrase.alias("phrase"))


def _score_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("keys") - 1))
    )
    part_counts = Lookup.of(counts.toDF("part", "occurrences"), "part")
    parts = {
        "l": F.slice("keys", 1, "cut"),
        "r": F.slice("keys", F.col("cut") + 1, F.size("keys")),
    }
    for name, part in parts.items():
        splits = part_counts.join(splits.withColumn("part", part)).withColumnRenamed(
            "occurrences", name
        )
    score = F.call_function(
        "div",
        1000 * _to_decimal("a") * _to_decimal("n"),
        _to_decimal("l") * _to_decimal("r"),
    )
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = splits.groupBy("lang", "phrase", "a", "n").agg(weakest)
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def _to_decimal(count: str) -> Column:
    """Cast a count column to a decimal type in which 1000 times the product of two counts is exact."""
    return F.col(count).cast("decimal(17, 0)")
