"""Naive Bayes inference: class scores, predictions and top-k classes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.functions.scores import (
    TIE_TOLERANCE,
    best_label,
    top_k_indices,
    posteriors,
)
from wordvote.functions.text import TOKENIZERS, Tokenizer, split_on_whitespace
from wordvote.operators.corpus import with_terms
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import Model, class_statistics
from wordvote.operators.scorer import Scorer
from wordvote.operators.term_matrix import passthrough_columns, build_match_aggregates

UNSEEN_RULES = ("laplace", "inverted")
# Probabilities below this are reported as 0.
NEGLIGIBLE_PROBABILITY = 1e-12


def check_scoring_mode(unseen: str = "laplace", tokenizer: str = "whitespace") -> None:
    """Raise `ValueError` for an unknown unseen-term rule or tokenizer."""
    if unseen not in UNSEEN_RULES:
        raise ValueError(f"unseen must be one of {UNSEEN_RULES}, not {unseen!r}")
    if tokenizer not in TOKENIZERS:
        raise ValueError(
            f"tokenizer must be one of {tuple(TOKENIZERS)}, not {tokenizer!r}"
        )


def naive_bayes(model: Model, unseen: str = "laplace") -> Scorer:
    """Build a scorer that computes ln(prior) plus the sum of ln(likelihood) over all tokens.

    A term unseen in a class has the likelihood 1 / (Nc + V) under ``laplace``. The legacy
    rule ``inverted`` uses Nc + V, which rewards unknown words and exists to reproduce old results.
    """
    check_scoring_mode(unseen=unseen)
    keys = [*model.by, "label"]
    classes = class_statistics(model)
    counts = model.term_counts
    slope = -F.log("denominator")
    weight = F.log1p("n")
    if unseen == "inverted":
        denominators = Lookup.of(classes, *keys)
        classes = denominators.frame
        counts = denominators.join(counts)
        slope, weight = -slope, weight + 2 * slope
    return Scorer.build(
        classes.select(*keys, F.log("prior").alias("bias"), slope.alias("slope")),
        counts.withColumn("weight", weight),
        model.by,
    )


class MultiRuleScorer(Scorer):
    """A scorer that applies all `naive_bayes` rules at once, emitting one row per ``unseen`` rule.

    The rules differ only in the sign of an unseen token's contribution to a class's score, so one
    lookup serves both as long as it also counts the tokens that each class has seen.
    """

    @classmethod
    def of(cls, model: Model) -> Scorer:
        """Build a multi-rule scorer from a model."""
        laplace = naive_bayes(model, "laplace")
        match_aggregates = build_match_aggregates(laplace.matrix.n_slots)
        return cls(laplace.class_blocks, laplace.matrix).tallying(**match_aggregates)

    def score(self, documents: DataFrame, in_parts: bool = False) -> DataFrame:
        """Return the class ``labels`` and ``scores`` for each document and ``unseen`` rule."""

        def compute_unseen_score(class_params: Column, matches: Column) -> Column:
            n_copies = 1 if in_parts else F.col("copies")[0]
            return class_params["slope"] * (F.col("length") - matches / n_copies)

        unseen_scores = F.zip_with(
            "classes", F.slice("matches", 1, F.size("classes")), compute_unseen_score
        )
        inverted = F.zip_with(
            "scores",
            unseen_scores,
            lambda score, unseen_score: score - 2 * unseen_score,
        )
        scores_by_rule = F.create_map(
            F.lit("laplace"), "scores", F.lit("inverted"), inverted
        )
        return self.evidence(documents, in_parts).select(
            *passthrough_columns(documents),
            F.col("classes.label").alias("labels"),
            F.explode(scores_by_rule).alias("unseen", "scores"),
        )


def get_tokenizer(name: str) -> Tokenizer:
    """Return the tokenizer for scoring: ``whitespace``, as in training, or the legacy ``space``."""
    check_scoring_mode(tokenizer=name)
    return TOKENIZERS[name]


def classify(
    corpus: DataFrame,
    model: Model,
    columns: Sequence[str] = ("doc_id",),
    *,
    unseen: str = "laplace",
    tokenizer: str = "whitespace",
    keep_unscored: bool = False,
) -> DataFrame:
    """Return each document's ``predicted`` class, ``score``, ``margin`` and ``confidence``.

    ``columns`` are passed through and together must identify a document: duplicate rows yield one
    prediction, and conflicting texts for one id raise an error. Ties go to the smallest label. An
    empty model returns no rows, or null predictions with ``keep_unscored``.
    """
    documents = with_terms(corpus, *columns, tokenizer=get_tokenizer(tokenizer))
    return naive_bayes(model, unseen).predict(documents, keep_unscored)


def score_documents(
    corpus: DataFrame,
    model: Model,
    columns: Sequence[str] = ("doc_id",),
    *,
    unseen: str = "laplace",
    tokenizer: str = "whitespace",
) -> DataFrame:
    """Compute the log ``score`` of every document for every ``candidate`` class."""
    documents = with_terms(corpus, *columns, tokenizer=get_tokenizer(tokenizer))
    return explode_class_scores(naive_bayes(model, unseen).score(documents))


def explode_class_scores(scored: DataFrame) -> DataFrame:
    """Explode the ``labels`` and ``scores`` arrays into rows of ``candidate`` and ``score``."""
    other_columns = [
        name for name in scored.columns if name not in ("labels", "scores")
    ]
    pairs = F.inline(F.arrays_zip("labels", "scores"))
    return scored.select(*other_columns, pairs.alias("candidate", "score"))


def best_class(scores: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``predicted`` class and highest ``score`` per group of (candidate, score) rows.

    Groups can be any size: each is reduced to one row per class before `collect_list`.
    """
    per_class = scores.groupBy(*columns, "candidate").agg(F.max("score").alias("score"))
    sorted_classes = F.sort_array(F.collect_list(F.struct("candidate", "score"))).alias(
        "classes"
    )
    return (
        per_class.groupBy(*columns)
        .agg(sorted_classes)
        .select(
            *columns,
            best_label("classes.candidate", "classes.score").alias("predicted"),
            F.array_max("classes.score").alias("score"),
        )
    )


def classify_by_name(
    corpus: DataFrame,
    model: Model,
    *,
    unseen: str = "laplace",
    tokenizer: str = "whitespace",
) -> DataFrame:
    """Return one prediction per ``doc_name`` for a corpus that may contain duplicate names.

    Records that share a name are scored separately, and the highest score determines the class.
    """
    tokenize = get_tokenizer(tokenizer)
    scored = score_named_records(corpus, naive_bayes(model, unseen), tokenize)
    candidates = explode_class_scores(scored.withColumn("top", F.array_max("scores")))
    top_candidates = candidates.where(F.col("top") - F.col("score") <= TIE_TOLERANCE)
    return best_class(top_candidates, ["doc_name"])


def score_named_records(
    corpus: DataFrame, scorer: Scorer, tokenizer: Tokenizer = split_on_whitespace
) -> DataFrame:
    """Return ``labels`` and ``scores`` per distinct ``doc_name`` and text of a corpus without ids.

    A hash of the text distinguishes records that share a name.
    """
    keyed = corpus.withColumn("digest", F.unhex(F.sha2("text", 256)))
    return scorer.score(
        with_terms(keyed, "doc_name", "digest", tokenizer=tokenizer)
    ).drop("digest")


def classify_with_models(
    corpus: DataFrame, models: Mapping[str, Model], columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Classify documents with several models in one pass, returning one column per model.

    An empty model predicts null.
    """

    def union_model_tables(table: str, *table_columns: str) -> DataFrame:
        frames = (
            getattr(model, table).select(F.lit(name).alias("model"), *table_columns)
            for name, model in models.items()
        )
        return reduce(DataFrame.unionByName, frames)

    combined_model = Model(
        union_model_tables("term_counts", "label", "term", "n"),
        union_model_tables("class_totals", "label", "n_tokens"),
        union_model_tables("vocabulary", "term"),
        by=("model",),
    )
    documents = with_terms(corpus, *columns).withColumn(
        "model", F.explode(F.lit(list(models)))
    )
    predictions = naive_bayes(combined_model).predict(documents, keep_unscored=True)
    pivot_columns = (
        F.max(F.when(F.col("model") == name, F.col("predicted"))).alias(name)
        for name in models
    )
    return predictions.groupBy(*columns).agg(*pivot_columns)


def top_classes(
    corpus: DataFrame,
    model: Model,
    count: int = 3,
    columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the top classes per document: 1-based ``class_rank``, ``candidate``, ``posterior``."""
    scored = naive_bayes(model).score(with_terms(corpus, *columns))
    ranked = scored.withColumn("posteriors", posteriors("scores")).select(
        "*", F.posexplode(top_k_indices("scores", count)).alias("place", "position")
    )
    posterior = F.get("posteriors", "position")
    return ranked.select(
        *columns,
        (F.col("place") + 1).alias("class_rank"),
        F.get("labels", "position").alias("candidate"),
        F.when(posterior < NEGLIGIBLE_PROBABILITY, 0.0)
        .otherwise(posterior)
        .alias("posterior"),
    )
