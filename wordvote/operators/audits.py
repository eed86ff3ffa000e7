"""Data quality checks to run on input before packing or training."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordvote.functions.keys import KEY_SEPARATOR, key_label, key_name, path_problem
from wordvote.functions.text import (
    count_lines,
    count_tokens,
    count_word_lines,
    decode_utf8,
    is_cleaned,
)
from wordvote.operators.checkpoints import materialize
from wordvote.operators.corpus import whitespace_tokens
from wordvote.operators.lookup import Lookup


def audit_corpus_files(files: DataFrame) -> DataFrame:
    """Report whether packing accepts each file (file_path, content) and how many lines it keeps."""
    line_counts = files.withColumn("text", decode_utf8("content")).select(
        "file_path",
        count_lines("text").alias("n_lines"),
        count_word_lines("text").alias("n_kept"),
    )
    content_status = F.when(F.col("n_kept") == 0, "no_words").otherwise("ok")
    status = F.coalesce(path_problem(F.col("file_path")), content_status)
    return line_counts.select(
        "file_path", status.alias("file_status"), "n_lines", "n_kept"
    )


def audit_packed_records(records: DataFrame) -> DataFrame:
    """Count the affected records per ``pack``, ``record_key`` and ``problem``."""
    key = F.col("record_key")
    has_colon = key.contains(KEY_SEPARATOR)
    key_stats = materialize(
        records.groupBy("pack", "record_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("record_value") == "").alias("n_empty"),
            F.count_if(~is_cleaned("record_value")).alias("n_unclean"),
        )
        .withColumn("name", F.when(has_colon, key_name(key)))
    )
    # Distinct keys with the same name must differ in class, so counting keys counts classes.
    classes_per_name = (
        key_stats.where(has_colon)
        .groupBy("pack", "name")
        .agg(F.count("*").alias("n_classes"))
    )
    shared_names = Lookup.of(
        classes_per_name.where(F.col("n_classes") > 1), "pack", "name"
    )

    key_problems = {
        "no_colon": ~has_colon,
        "extra_colon": F.col("name").contains(KEY_SEPARATOR),
        "empty_class": has_colon & (key_label(key) == ""),
        "empty_name": F.col("name") == "",
        "repeated_key": F.col("n_rows") > 1,
        "shared_name": F.isnotnull("n_classes"),
    }
    problem_counts = {
        problem: F.when(condition, F.col("n_rows"))
        for problem, condition in key_problems.items()
    }
    problem_counts |= {
        "empty_value": F.col("n_empty"),
        "unclean_value": F.col("n_unclean"),
    }
    return (
        shared_names.join(key_stats, "left")
        .withColumns(problem_counts)
        .unpivot(["pack", "record_key"], list(problem_counts), "problem", "n_records")
        .where(F.col("n_records") > 0)
    )


def corpus_profile(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact size and length statistics per ``corpus`` and ``label``, including null labels.

    The median is computed from a histogram of document lengths, so each window partition is bounded
    by the number of distinct lengths in a class rather than its number of documents.
    """
    named_corpora = (
        corpus.select(F.lit(name).alias("corpus"), "label", "text")
        for name, corpus in corpora.items()
    )
    documents = reduce(DataFrame.unionByName, named_corpora)
    group_cols = ["corpus", "label"]

    histogram = documents.groupBy(
        *group_cols, count_tokens("text").alias("length")
    ).agg(F.count("*").alias("n"))
    class_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("n").over(class_window.orderBy("length"))
    reaches_half = 2 * cumulative_count >= F.sum("n").over(class_window)
    vocab_sizes = (
        whitespace_tokens(documents)
        .groupBy(*group_cols)
        .agg(F.count_distinct("term").alias("n_terms"))
    )
    return (
        histogram.withColumn("reaches_half", reaches_half)
        .unionByName(vocab_sizes, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_docs"),
            F.sum(F.when(F.col("length") == 0, F.col("n")).otherwise(0)).alias(
                "n_empty"
            ),
            F.sum(F.col("n") * F.col("length")).alias("n_tokens"),
            F.zeroifnull(F.max("n_terms")).alias("n_terms"),
            F.min(F.when(F.col("reaches_half"), F.col("length"))).alias(
                "median_tokens"
            ),
            F.max("length").alias("max_tokens"),
        )
    )
