"""Queries that run each operator with production settings on a directory of standard tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each
stored as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.llm.alignment import align_documents, count_token_links
from wordvote.llm.collocations import find_collocations, top_collocations
from wordvote.llm.encoding import get_tokenizer_path
from wordvote.llm.exact_dedup import find_exact_duplicates
from wordvote.llm.jaccard_join import jaccard_join
from wordvote.llm.lm_scoring import (
    encode_subwords,
    score_subwords,
    train_language_model,
)
from wordvote.llm.mixing import MixConfig, plan_mix
from wordvote.llm.neighbours import build_index, search
from wordvote.llm.packing import (
    SequenceLimits,
    extract_prompt_response_pairs,
    pack_documents,
    pack_instructions,
)
from wordvote.llm.passage_dedup import remove_duplicate_passages
from wordvote.llm.quality import score_quality, train_quality
from wordvote.llm.token_counts import attribute_tokens
from wordvote.llm.token_files import write_token_files
from wordvote.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from wordvote.llm.unigrams import unigram_scores
from wordvote.session import new_scratch_folder
from wordvote.sources.tables import Tables, read_corpus, read_table

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_rate=2.0)
LIMITS = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
CHAT_LIMITS = SequenceLimits(tokens=1024, segments=4, loss_tokens=896)


def near_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's component and link count at 0.8 similarity over five-word shingles."""
    return jaccard_join(read_documents(spark, table_dir))


def without_repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return remove_duplicate_passages(read_documents(spark, table_dir))


def packed_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the placement of each document piece in 1024-token sequences."""
    return build_packed_pieces(read_documents(spark, table_dir)).drop("ids")


def packed_conversations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack each response and its preceding turn into sequences within all three `CHAT_LIMITS`."""
    turns = read_table(spark, Tables(spark, table_dir).path("conversations"))
    return pack_instructions(
        extract_prompt_response_pairs(turns), get_tokenizer_path(), 0, CHAT_LIMITS
    ).sequences()


def nearest_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the 20 nearest other vectors by inner product for every twentieth vector."""
    vectors = read_table(spark, Tables(spark, table_dir).path("embeddings"))
    return search(build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0), k=20)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_documents(spark, table_dir)
    held_out = _fold_id(3) == 1
    model = train_quality(
        docs, _read_labels(spark, table_dir, "quality").where(~held_out)
    )
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels from training."""
    docs = read_documents(spark, table_dir)
    held_out = _fold_id(5) == 0
    scores = score_toxicity(docs, fit_toxicity_model(docs, table_dir))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def exact_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    duplicates = find_exact_duplicates(read_documents(spark, table_dir))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def stored_token_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's location and checksum."""
    docs = read_documents(spark, table_dir)
    files = write_token_files(
        docs, new_scratch_folder(spark), get_tokenizer_path(), end_id=2
    )
    return files.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def line_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the tokens attributed to each line of each document."""
    return attribute_tokens(read_documents(spark, table_dir), get_tokenizer_path())


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the words each document contributes to the `MIX_CONFIG` mix, including repeats."""
    mix = plan_mix(read_documents(spark, table_dir), MIX_CONFIG)
    sampled_words = F.col("row.size") * F.col("copies")
    return mix.allot(mix.sizes).select(
        "row.doc_id", "row.size", "source_size", "target", sampled_words.alias("taken")
    )


def strongest_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language among phrases with at least 100 occurrences."""
    return top_collocations(find_collocations(read_documents(spark, table_dir)), 2000)


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document with unigram and attention models, holding out a seventh from both."""
    docs = read_documents(spark, table_dir)
    held_out = _fold_id(7) == 2
    unigram_df = unigram_scores(docs, ~held_out)
    subwords = encode_subwords(docs, get_tokenizer_path())
    attention_df = score_subwords(
        subwords, train_language_model(subwords.where(~held_out))
    )
    return unigram_df.join(attention_df, "doc_id").select(
        "doc_id", held_out.alias("held_out"), *unigram_df.columns[1:], "score", "n_ids"
    )


def token_alignments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    docs = read_documents(spark, table_dir)
    tokenizers = get_tokenizer_path(), get_tokenizer_path("piece_bpe_32k.model")
    aligned = align_documents(
        docs, *tokenizers, count_token_links(docs, *tokenizers), hash_groups
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return aligned.select("doc_id", *count_cols, F.col("groups").alias("groups_sha256"))


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table."""
    return read_corpus(spark, Tables(spark, table_dir).path("documents"))


def fit_toxicity_model(docs: DataFrame, table_dir: str) -> ToxicityModel:
    """Train a toxicity model on four fifths of the documents in the ``labels`` table."""
    return train_toxicity(
        docs,
        _read_labels(docs.sparkSession, table_dir, "toxic").where(_fold_id(5) != 0),
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents within `LIMITS` and return one row per piece, with token ids and checksum."""
    packing = pack_documents(docs, get_tokenizer_path(), end_id=0, limits=LIMITS)
    pieces = packing.pieces.withColumn("ids_crc32", F.crc32("ids"))
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    placed_pieces = replace(packing, pieces=pieces).placed()
    return placed_pieces.select(*columns, "example_id", "loss_tokens", "ids")


def _read_labels(spark: SparkSession, table_dir: str, label_col: str) -> DataFrame:
    labels = read_table(spark, Tables(spark, table_dir).path("labels"))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
