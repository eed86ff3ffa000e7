"""Model inspection: distinctive terms, divergence between classes and prediction explanations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.functions.scores import top_k_indices, round_for_ranking
from wordvote.functions.text import distinct_words
from wordvote.operators.classification import naive_bayes, explode_class_scores
from wordvote.operators.corpus import frequency_table, with_terms
from wordvote.operators.lookup import Lookup, sample_for_hot_keys
from wordvote.operators.model import (
    Model,
    class_sizes,
    class_statistics,
    count_terms,
    sum_over_classes,
)
from wordvote.operators.ranking import top_n_per_group
from wordvote.operators.scorer import Scorer

# Divergences below this threshold are floating-point noise between identical classes.
NEGLIGIBLE_DIVERGENCE = 1e-9


def distinctive_terms(model: Model, count: int = 20) -> DataFrame:
    """Return each class's top terms by ``weight``, the one-vs-rest log likelihood ratio."""
    class_lookup = Lookup.of(class_statistics(model), "label")
    counts = class_lookup.join(
        model.term_counts.withColumn("term_total", sum_over_classes("n"))
    )
    rest_denominator = F.col("total_tokens") - F.col("n_tokens") + F.col("vocab_size")
    class_likelihood = (F.col("n") + 1) / F.col("denominator")
    rest_likelihood = (F.col("term_total") - F.col("n") + 1) / rest_denominator
    weighted = counts.select(
        "label",
        "term",
        "n",
        round_for_ranking(F.log(class_likelihood) - F.log(rest_likelihood)).alias(
            "weight"
        ),
    )
    ranked = top_n_per_group(
        weighted, ["label"], [F.desc("weight"), "term"], count, "term_rank"
    )
    return ranked.select("label", "term_rank", "term", "n", "weight")


def chi_square_terms(corpus: DataFrame, count: int = 100) -> DataFrame:
    """Return each class's top positively associated terms by chi-square on term presence."""
    doc_frequencies = count_terms(corpus, distinct_words).withColumnRenamed(
        "n", "n_docs"
    )
    size_lookup, total_docs = class_sizes(corpus)
    contingency = size_lookup.join(
        doc_frequencies.withColumn("term_docs", sum_over_classes("n_docs"))
    )

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(18, 0)")

    def marginal_product(column: str) -> Column:
        return F.col(column).cast("double") * (total_docs - F.col(column))

    # A*D - B*C of the 2x2 contingency table, from its marginals. The products can overflow 64 bits.
    observed = to_decimal(F.col("n_docs")) * to_decimal(F.lit(total_docs))
    determinant = (
        observed - to_decimal(F.col("class_docs")) * to_decimal(F.col("term_docs"))
    ).cast("double")
    chi2 = (
        total_docs
        * determinant
        * determinant
        / (marginal_product("class_docs") * marginal_product("term_docs"))
    )
    associated_terms = contingency.where(determinant > 0).select(
        "label", "term", "n_docs", round_for_ranking(chi2).alias("chi2")
    )
    ranked = top_n_per_group(
        associated_terms, ["label"], [F.desc("chi2"), "term"], count, "term_rank"
    )
    return ranked.select("label", "term_rank", "term", "n_docs", "chi2")


def class_divergence(model: Model) -> DataFrame:
    """Compute ``shared_terms`` and the Kullback-Leibler ``divergence`` per ordered class pair.

    To avoid a self-join on term counts, each class is scored as one document containing every term
    n + 1 times. The divergence is its per-token log likelihood under its own class minus that under
    the other class. A second classifier with unit weights counts shared terms in the same pass.
    """
    overlap_flags = F.explode(F.lit([False, True]))
    is_overlap = F.col("is_overlap")

    def select_by_metric(divergence_value: Column, overlap_value: float) -> Column:
        return F.when(is_overlap, overlap_value).otherwise(divergence_value)

    log_counts = model.term_counts.groupBy("label").agg(
        F.sum(F.log1p("n")).alias("log_counts")
    )
    class_lookup = Lookup.of(class_statistics(model).join(log_counts, "label"), "label")
    vocab_log_likelihood = F.col("log_counts") - F.col("vocab_size") * F.log(
        "denominator"
    )
    class_params = class_lookup.frame.withColumn("is_overlap", overlap_flags).select(
        "is_overlap",
        "label",
        select_by_metric(vocab_log_likelihood, 0.0).alias("bias"),
        select_by_metric(-F.log("denominator"), 0.0).alias("slope"),
    )
    counts = model.term_counts.withColumn("is_overlap", overlap_flags)
    scorer = Scorer.build(
        class_params,
        counts.withColumn("weight", select_by_metric(F.log1p("n"), 1.0)),
        ["is_overlap"],
    )

    term_entry = F.struct("term", select_by_metric(F.col("n"), 1.0).alias("value"))
    document_parts = counts.select(
        "is_overlap", "label", F.array(term_entry).alias("terms")
    )
    scored = scorer.score(document_parts, in_parts=True)
    self_score = F.element_at(
        "scores", F.array_position("labels", F.col("label")).cast("int")
    )
    pairs = explode_class_scores(
        class_lookup.join_unskewed(scored).withColumn("own", self_score)
    )
    divergence = (F.col("own") - F.col("score")) / F.col("denominator")
    divergence = F.when(divergence < NEGLIGIBLE_DIVERGENCE, 0.0).otherwise(divergence)
    return (
        pairs.where(F.col("label") != F.col("candidate"))
        .groupBy("label", F.col("candidate").alias("other_label"))
        .agg(
            F.max(F.when(is_overlap, F.col("score")))
            .cast("bigint")
            .alias("shared_terms"),
            F.max(F.when(~is_overlap, divergence)).alias("divergence"),
        )
    )


def explain_predictions(corpus: DataFrame, model: Model, count: int = 3) -> DataFrame:
    """Return each document's terms that most favour its ``predicted`` class over the ``runner_up``.

    A term's ``weight`` is its occurrence count times its log likelihood ratio between the two.
    """
    scorer = naive_bayes(model)
    scored = scorer.evidence(with_terms(corpus, "doc_id")).where(F.size("classes") > 1)
    with_top_indices = scored.withColumn("places", top_k_indices("scores", 2))
    predicted, runner_up = (F.get("classes", F.col("places")[rank]) for rank in (0, 1))
    top_two_lookup = Lookup.of(
        with_top_indices.select(
            "doc_id", predicted.alias("first"), runner_up.alias("second")
        ),
        "doc_id",
    )

    per_term = model.term_counts.repartition("term").groupBy("term")
    class_counts = per_term.agg(F.collect_list(F.struct("label", "n")).alias("cells"))
    term_lookup = Lookup.of(
        class_counts.select("term", "cells.label", "cells.n"), "term"
    )

    def log_likelihood(class_col: str) -> Column:
        index = F.array_position("label", F.col(f"{class_col}.label")).cast("int") - 1
        return F.log1p(F.zeroifnull(F.get("n", index))) + F.col(f"{class_col}.slope")

    texts = corpus.select("doc_id", "text")
    frequencies = frequency_table(top_two_lookup.join_unskewed(texts))
    terms = term_lookup.join(
        frequencies, "left", frequency_table(sample_for_hot_keys(texts))
    )
    weight = F.col("occurrences") * (log_likelihood("first") - log_likelihood("second"))
    weighted = terms.select(
        "doc_id",
        F.col("first.label").alias("predicted"),
        F.col("second.label").alias("runner_up"),
        "term",
        round_for_ranking(weight).alias("weight"),
    )
    ranked = top_n_per_group(
        weighted, ["doc_id"], [F.desc("weight"), "term"], count, "term_rank"
    )
    return ranked.select(
        "doc_id", "term_rank", "predicted", "runner_up", "term", "weight"
    )
