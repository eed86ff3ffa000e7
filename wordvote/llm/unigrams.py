"""A unigram model with add-one smoothing, used as the baseline for language model scores.

Texts are split on ASCII whitespace with A-Z lower-cased, and terminated by an end token distinct
from every word. With c a token's count in the training documents, N the total token count and V the
vocabulary size, a token has probability (c + 1) / (N + V + 1). The counts are stored in a table of
arbitrary size, and words are identified by 64-bit hashes.

See `wordvote.llm.documents` for how irregular rows are handled. Without training documents, every
score is 0.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.documents import select_document_texts
from wordvote.llm.key_sums import KeyTable
from wordvote.llm.words import split_words
from wordvote.operators.checkpoints import measure, releasing_shuffles
from wordvote.ragged import Ragged
from wordvote.tasks import Columns, map_chunks

MAX_BROADCAST_WORDS = 1_000_000

# Larger chunks pre-aggregate more repeated words, so fewer partial counts are shuffled.
_CHUNK_BYTES = 2**23
_END_TOKEN = 0


def unigram_scores(
    docs: DataFrame, is_training: Column, max_sent_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return doc_id, n_tokens, n_known (c > 0), train_tokens (N) and log10 base_score per document.

    ``is_training`` selects the training documents; null is treated as false. ``max_sent_words``
    limits the number of word counts broadcast to executors and does not affect results.
    """
    texts = select_document_texts(
        docs, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    training = texts.where("is_training").select("text")
    partial_counts = map_chunks(
        training, _count, "key long, n long", n_bytes=_CHUNK_BYTES
    )
    with releasing_shuffles(docs.sparkSession):
        counts, stats = measure(
            partial_counts.groupBy("key").agg(F.sum("n").alias("n")),
            as_table=True,
            n_tokens=F.zeroifnull(F.sum("n")),
            n_distinct=F.count("*"),
        )
    value_cols = {
        "n_known": F.lit(1).cast("long"),
        "log_counts": F.log10(F.col("n") + 1),
    }
    table = KeyTable.of(counts.withColumns(value_cols), max_sent_words)
    log_denominator = math.log10(stats["n_tokens"] + stats["n_distinct"] + 1)
    return table.sums(texts.drop("is_training"), _hash_tokens, "n_tokens long").select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(stats["n_tokens"]).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_denominator).alias("base_score"),
    )


def _hash_tokens(batch: pa.RecordBatch) -> tuple[Ragged, Columns]:
    hashes = split_words(batch["text"]).hashes.ending_in(_END_TOKEN)
    return hashes.holding(hashes.values.view(np.int64)), {"n_tokens": hashes.lengths}


def _count(batch: pa.RecordBatch) -> Columns:
    codes, keys = pd.factorize(_hash_tokens(batch)[0].values)
    return {"key": keys, "n": np.bincount(codes)}
