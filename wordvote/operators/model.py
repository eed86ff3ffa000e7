"""The multinomial Naive Bayes model: three count tables and the probabilities derived from them.

With n a term's count in a class, Nc the class's token count, N the total token count and V the
vocabulary size, a class's prior is Nc / N and a term's likelihood in it is (n + 1) / (Nc + V).
Priors are based on token counts, not document counts, so Spark ML's classifier cannot be used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordvote.functions.text import Tokenizer, count_tokens, split_on_whitespace
from wordvote.operators.checkpoints import materialize
from wordvote.operators.corpus import filter_labelled, token_table
from wordvote.operators.lookup import Lookup, filter_by_keys


@dataclass(frozen=True)
class Model:
    """Term counts (label, term, n), class totals (label, n_tokens) and vocabulary (term).

    If ``by`` names grouping columns present in all three tables, they hold one model per group,
    such as one per fold, and all the models are trained and applied in a single query plan.
    """

    term_counts: DataFrame
    class_totals: DataFrame
    vocabulary: DataFrame
    by: tuple[str, ...] = ()
    # Number of terms that count towards V but were dropped when filtering to specific documents.
    unlisted_terms: int = 0
    # Number of stored rows skipped on load because their count was not positive.
    ignored_counts: int = 0

    @classmethod
    def from_counts(cls, term_counts: DataFrame, by: Sequence[str] = ()) -> Model:
        """Build a model from positive counts, materializing them as all three tables use them."""
        counts = materialize(term_counts)
        return cls(counts, class_totals(counts, by), vocabulary(counts, by), tuple(by))

    @classmethod
    def from_stored(cls, stored_counts: DataFrame) -> Model:
        """Build a model by summing stored rows (label, term, n), skipping invalid counts."""
        model = cls.from_counts(add_counts(filter_valid_counts(stored_counts)))
        return replace(
            model, ignored_counts=filter_invalid_counts(stored_counts).count()
        )

    @cached_property
    def stats(self) -> dict[str, int]:
        """The cached `model_stats` of an ungrouped model."""
        row = model_stats(self.class_totals, self.vocabulary).first()
        return {**row.asDict(), "vocab_size": row.vocab_size + self.unlisted_terms}

    @cached_property
    def family_stats(self) -> Lookup:
        """The cached `model_stats` of each ``by`` group."""
        return Lookup.of(
            model_stats(self.class_totals, self.vocabulary, self.by), *self.by
        )


def fit(corpus: DataFrame, tokenizer: Tokenizer = split_on_whitespace) -> Model:
    """Train a model on the labelled documents of a corpus (label, text) in a single scan."""
    return Model.from_counts(count_terms(corpus, tokenizer))


def count_terms(
    corpus: DataFrame, tokenizer: Tokenizer = split_on_whitespace
) -> DataFrame:
    """Tokenize a corpus and count its terms per class."""
    return class_term_counts(token_table(corpus.select("label", "text"), tokenizer))


def class_term_counts(tokens: DataFrame) -> DataFrame:
    """Count each term of a token table per class. Zero counts are omitted."""
    return filter_labelled(tokens).groupBy("label", "term").agg(F.count("*").alias("n"))


def class_sizes(corpus: DataFrame) -> tuple[Lookup, int]:
    """Count documents per class (label, class_docs) and in total, including empty documents."""
    doc_counts = Lookup.of(
        filter_labelled(corpus).groupBy("label").agg(F.count("*").alias("class_docs")),
        "label",
    )
    return doc_counts, doc_counts.frame.agg(F.sum("class_docs")).first()[0] or 0


def class_totals(term_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total token count of each class."""
    return term_counts.groupBy(*by, "label").agg(F.sum("n").alias("n_tokens"))


def count_class_tokens(corpus: DataFrame) -> DataFrame:
    """Compute class totals directly from document lengths, which avoids shuffling terms."""
    totals = (
        filter_labelled(corpus)
        .groupBy("label")
        .agg(F.sum(count_tokens("text")).alias("n_tokens"))
    )
    return totals.where(F.col("n_tokens") > 0)


def vocabulary(term_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct terms across all classes."""
    return term_counts.select(*by, "term").distinct()


def filter_counts_to_corpus(corpus: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Filter counts to the terms that occur in a corpus, the only ones needed to score it."""
    return filter_by_keys(
        term_counts, token_table(corpus, split_on_whitespace).select("term")
    )


def sum_over_classes(column: str) -> Column:
    """Sum a column over a window partitioned by term. Expects one row per class and term."""
    return F.sum(column).over(Window.partitionBy("term"))


def filter_valid_counts(stored_counts: DataFrame) -> DataFrame:
    """Keep only positive counts. Invalid ones can result from a 32-bit overflow, for example."""
    return stored_counts.where(F.col("n") > 0)


def filter_invalid_counts(stored_counts: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_counts` drops: null, zero or negative counts."""
    return stored_counts.where(F.zeroifnull("n") <= 0)


def add_counts(*term_counts: DataFrame) -> DataFrame:
    """Sum count tables by (label, term) and drop zero sums. Allows duplicates and negatives."""
    unioned = reduce(
        DataFrame.unionByName, (df.select("label", "term", "n") for df in term_counts)
    )
    return (
        unioned.groupBy("label", "term")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") != 0)
    )


def add_class_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Sum two tables of class totals, dropping classes that sum to 0."""
    sums = (
        totals.unionByName(deltas)
        .groupBy("label")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    return sums.where(F.col("n_tokens") != 0)


def signed_term_counts(documents: DataFrame) -> DataFrame:
    """Compute the count deltas for documents added (``sign`` 1) or removed (``sign`` -1)."""
    signed = filter_labelled(documents).select(
        "label", "text", F.col("sign").alias("n")
    )
    return add_counts(token_table(signed, split_on_whitespace))


def apply_count_deltas(model: Model, deltas: DataFrame) -> tuple[Model, DataFrame]:
    """Apply signed count deltas to a model. Return the updated model and the changed counts.

    Both include ``n_before`` alongside ``n``. If the deltas cover few terms, only the counts of
    those terms are shuffled and the rest of the model is passed through unchanged.
    """
    deltas = materialize(
        deltas.select("label", "term", "n", F.lit(0).alias("n_before"))
    )
    delta_terms = Lookup.of(vocabulary(deltas), "term")

    def split_by_delta_terms(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        if not delta_terms.fits:
            return df, df.limit(0)
        return delta_terms.join(df, "semi"), delta_terms.join(df, "anti")

    counts = model.term_counts.select(
        "label", "term", "n", F.col("n").alias("n_before")
    )
    affected, unaffected = split_by_delta_terms(counts)
    _, unaffected_terms = split_by_delta_terms(model.vocabulary)
    sums = (F.sum(name).alias(name) for name in ("n", "n_before"))
    merged = materialize(
        affected.unionByName(deltas).groupBy("label", "term").agg(*sums)
    )
    # Clamp at zero: in a pruned model, a negative delta may exceed the remaining count.
    merged = merged.withColumn("n", F.greatest("n", F.lit(0)))
    token_deltas = merged.select(
        "label", (F.col("n") - F.col("n_before")).alias("n_tokens")
    )
    updated = Model(
        filter_valid_counts(merged).unionByName(unaffected),
        add_class_totals(model.class_totals, token_deltas),
        vocabulary(filter_valid_counts(merged)).unionByName(unaffected_terms),
    )
    return updated, merged.where(F.col("n") != F.col("n_before"))


def drop_rare_terms(term_counts: DataFrame, min_count: int) -> DataFrame:
    """Drop terms whose total count across all classes is below ``min_count``."""
    with_totals = term_counts.withColumn("term_total", sum_over_classes("n"))
    return with_totals.where(F.col("term_total") >= min_count).drop("term_total")


def model_stats(
    totals: DataFrame, terms: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_tokens`` and exact ``vocab_size`` from totals and vocabulary (0 if empty)."""
    unioned = totals.unionByName(
        terms.select(*by, F.lit(1).alias("one")), allowMissingColumns=True
    )
    return unioned.groupBy(*by).agg(
        F.zeroifnull(F.sum("n_tokens")).alias("total_tokens"),
        F.count("one").alias("vocab_size"),
    )


def class_statistics(model: Model) -> DataFrame:
    """Return class totals with the model statistics, ``prior`` and ``denominator`` (Nc + V)."""
    if model.by:
        classes = model.family_stats.join(model.class_totals)
    else:
        constants = {name: F.lit(value) for name, value in model.stats.items()}
        classes = model.class_totals.withColumns(constants)
    return classes.withColumns(
        {
            "prior": F.col("n_tokens") / F.col("total_tokens"),
            "denominator": (F.col("n_tokens") + F.col("vocab_size")).cast("double"),
        }
    )


def class_priors(totals: DataFrame) -> DataFrame:
    """Add ``prior`` to class totals: the class's share of all tokens, or null if there are none."""
    total_tokens = totals.agg(F.sum("n_tokens")).scalar()
    return totals.withColumn("prior", F.try_divide("n_tokens", total_tokens))


def term_likelihoods(model: Model) -> DataFrame:
    """Return term counts with ``prob``, the Laplace-smoothed likelihood of a term in its class."""
    keys = [*model.by, "label"]
    denominators = Lookup.of(
        class_statistics(model).select(*keys, "denominator"), *keys
    )
    likelihood = (F.col("n") + 1) / F.col("denominator")
    return denominators.join(model.term_counts).select(
        *keys, "term", "n", likelihood.alias("prob")
    )


def unseen_weights(model: Model) -> DataFrame:
    """Return each class's weight for unseen terms under the Laplace and inverted scoring rules."""
    return class_statistics(model).select(
        *model.by,
        "label",
        (1 / F.col("denominator")).alias("laplace_weight"),
        F.col("denominator").alias("inverted_weight"),
    )
