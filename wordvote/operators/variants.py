"""Alternative count-based classifiers that share the same tokens and the same `Scorer`.

Unless noted otherwise, each trains on a corpus (label, text), classifies documents (doc_id, text)
and returns the output of `Scorer.predict`. In the formulas, n is a term's count in a class, Nc the
class total, N the total over all classes and V the vocabulary size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordvote.functions.scores import TIE_TOLERANCE
from wordvote.functions.text import (
    hash_bucket,
    damped_frequencies,
    distinct_words,
    hashed_words,
    split_on_whitespace,
    words_and_pairs,
)
from wordvote.operators.checkpoints import materialize, measure
from wordvote.operators.classification import (
    naive_bayes,
    explode_class_scores,
    score_named_records,
)
from wordvote.operators.corpus import (
    frequency_table,
    filter_labelled,
    whitespace_tokens,
    with_terms,
)
from wordvote.operators.inspection import chi_square_terms
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import (
    Model,
    class_sizes,
    class_statistics,
    class_term_counts,
    class_totals,
    count_terms,
    fit,
    sum_over_classes,
    vocabulary,
)
from wordvote.operators.partitions import (
    partition_by_class,
    partition_by_id,
    shuffling_into,
)
from wordvote.operators.scorer import Scorer


def classify_with_bigrams(training: DataFrame, documents: DataFrame) -> DataFrame:
    """Classify using both unigrams and bigrams, to capture phrases.

    Most bigrams are rare, so their counts and weights are many times the size of the text.
    Partitions are therefore sized by text volume rather than by file splits or a fixed count.
    """
    training, n_train_partitions = partition_by_class(training)
    documents, n_doc_partitions = partition_by_id(documents)
    with shuffling_into(
        training.sparkSession, at_least=n_train_partitions + n_doc_partitions
    ):
        scorer = naive_bayes(fit(training, words_and_pairs))
        tokenized = with_terms(documents, "doc_id", tokenizer=words_and_pairs)
        return materialize(scorer.predict(tokenized))


def classify_hashed_terms(
    training: DataFrame, documents: DataFrame, n_buckets: int = 2**18
) -> DataFrame:
    """Classify using feature hashing, which bounds the model size as the corpus grows."""
    tokens = whitespace_tokens(training).withColumn(
        "term", hash_bucket(F.col("term"), n_buckets)
    )
    scorer = naive_bayes(Model.from_counts(class_term_counts(tokens)))
    hashing_tokenizer = partial(hashed_words, n_buckets=n_buckets)
    return scorer.predict(with_terms(documents, "doc_id", tokenizer=hashing_tokenizer))


def classify_selected_terms(
    training: DataFrame, documents: DataFrame, terms_per_class: int = 100
) -> DataFrame:
    """Classify using chi-square feature selection, ignoring terms not selected for any class."""
    top_terms = chi_square_terms(training, terms_per_class)
    selected = Lookup.of(vocabulary(top_terms), "term")
    model = Model.from_counts(
        class_term_counts(selected.join(whitespace_tokens(training), "semi"))
    )
    scorer = Scorer.build(
        _multinomial_classes(model),
        model.term_counts.withColumn("weight", F.log1p("n")),
        per_term=selected.frame.withColumn("mass", F.lit(1.0)),
    )
    return scorer.predict(with_terms(documents, "doc_id"))


def classify_tfidf(training: DataFrame, documents: DataFrame) -> DataFrame:
    """Classify using TF-IDF, ln(1 + occurrences) * ln((D + 1) / df), in training and scoring."""
    idf = F.log((filter_labelled(training).count() + 1) / sum_over_classes("n_docs"))
    weighted = (
        frequency_table(filter_labelled(training))
        .groupBy("label", "term")
        .agg(
            F.count("*").alias("n_docs"), F.sum(F.log1p("occurrences")).alias("damped")
        )
        .withColumn("idf", idf)
    )
    model = Model.from_counts(
        weighted.select(
            "label", "term", "idf", (F.col("damped") * F.col("idf")).alias("n")
        )
    )
    scorer = Scorer.build(
        _multinomial_classes(model),
        model.term_counts.withColumn("weight", F.col("idf") * F.log1p("n")),
        per_term=model.term_counts.groupBy("term").agg(F.max("idf").alias("mass")),
    )
    return scorer.predict(with_terms(documents, "doc_id", tokenizer=damped_frequencies))


def classify_complement(training: DataFrame, documents: DataFrame) -> DataFrame:
    """Classify using complement naive Bayes (Rennie et al., 2003).

    A class is scored by how poorly the document fits all other classes. With m a term's count in
    those classes, each in-vocabulary token adds -ln((m + 1) / (N - Nc + V)).
    """
    model = fit(training)
    denominator = F.col("total_tokens") - F.col("n_tokens") + F.col("vocab_size")
    classes = class_statistics(model).select(
        "label", F.lit(0.0).alias("bias"), F.log(denominator).alias("slope")
    )
    term_total = sum_over_classes("n")
    scorer = Scorer.build(
        classes,
        model.term_counts.withColumn(
            "weight", F.log1p(term_total) - F.log1p(term_total - F.col("n"))
        ),
        per_term=model.term_counts.groupBy("term").agg(
            F.lit(1.0).alias("mass"), (-F.log1p(F.sum("n"))).alias("shared")
        ),
    )
    return scorer.predict(with_terms(documents, "doc_id"))


def classify_bernoulli(
    training: DataFrame, documents: DataFrame, min_docs: int = 5
) -> DataFrame:
    """Classify using Bernoulli naive Bayes over terms found in at least ``min_docs`` documents.

    A term found in d of a class's Dc documents has probability (d + 1) / (Dc + 2). The bias is the
    score of a document with every term absent, so scoring only visits the terms that are present.
    """
    sizes, n_docs = class_sizes(training)
    doc_freqs = count_terms(training, distinct_words).withColumn(
        "term_docs", sum_over_classes("n")
    )
    frequent_terms = sizes.join(doc_freqs.where(F.col("term_docs") >= min_docs))
    # Log probability that the term is absent, relative to a term unseen in the class.
    absence = F.log1p(-F.col("n") / (F.col("class_docs") + 1))
    cells = materialize(
        frequent_terms.select("label", "term", "n", absence.alias("absence"))
    )
    terms, stats = measure(vocabulary(cells), n_terms=F.count("*"))

    absence_sums = cells.groupBy("label").agg(F.sum("absence").alias("absences"))
    class_docs = F.col("class_docs")
    all_absent = F.zeroifnull("absences") + stats["n_terms"] * F.log1p(
        -1 / (class_docs + 2)
    )
    classes = sizes.frame.join(absence_sums, "label", "left").select(
        "label",
        (F.log(class_docs / n_docs) + all_absent).alias("bias"),
        (-F.log1p(class_docs)).alias("slope"),
    )
    scorer = Scorer.build(
        classes,
        cells.withColumn("weight", F.log1p("n") - F.col("absence")),
        per_term=terms.withColumn("mass", F.lit(1.0)),
    )
    return scorer.predict(with_terms(documents, "doc_id", tokenizer=distinct_words))


def classify_multi_label(training: DataFrame, documents: DataFrame) -> DataFrame:
    """Return every class with positive one-vs-rest ``log_odds`` for each ``doc_name``.

    ``training`` (label, doc_name, text) is grouped by name and text, so each document carries all
    of its labels. When classifying, a name with several texts gets the maximum score per class.
    """
    labelled_docs = (
        filter_labelled(training)
        .groupBy("doc_name", "text")
        .agg(F.collect_set("label").alias("labels"))
    )
    # An extra null label holds the totals, counting each document once regardless of its labels.
    with_total = F.explode(F.array_append("labels", F.lit(None).cast("string")))
    tokens = labelled_docs.select(
        F.explode(split_on_whitespace("text")).alias("term"), "labels"
    )
    term_counts = (
        tokens.select("term", with_total.alias("label"))
        .groupBy("label", "term")
        .agg(F.count("*").alias("n"))
    )
    overall_count = F.when(F.isnull("label"), F.col("n"))
    counts, stats = measure(
        term_counts.withColumn(
            "term_total", F.max("n").over(Window.partitionBy("term"))
        ),
        total_tokens=F.zeroifnull(F.sum(overall_count)),
        vocab_size=F.count(overall_count),
    )

    class_tokens = F.col("n_tokens")
    rest_tokens = stats["total_tokens"] - F.col("n_tokens")
    classes = (
        class_totals(filter_labelled(counts))
        .where(rest_tokens > 0)
        .select(
            "label",
            F.log(class_tokens / rest_tokens).alias("bias"),
            F.log(
                (rest_tokens + stats["vocab_size"])
                / (class_tokens + stats["vocab_size"])
            ).alias("slope"),
        )
    )
    rest_count = F.col("term_total") - F.col("n")
    scorer = Scorer.build(
        classes,
        counts.withColumn(
            "weight", F.log1p("n") - F.log1p(rest_count) + F.log1p("term_total")
        ),
        per_term=counts.where(F.isnull("label")).select(
            "term", (-F.log1p("n")).alias("shared")
        ),
    )
    log_odds = explode_class_scores(score_named_records(documents, scorer))
    return (
        log_odds.where(F.col("score") > TIE_TOLERANCE)
        .groupBy("doc_name", F.col("candidate").alias("label"))
        .agg(F.max("score").alias("log_odds"))
    )


def _multinomial_classes(model: Model) -> DataFrame:
    return class_statistics(model).select(
        "label", F.log("prior").alias("bias"), (-F.log("denominator")).alias("slope")
    )
