"""Evaluate many related models at once across folds, training sizes, smoothing and scoring modes.

Counts are additive, so each evaluation derives all its models from one pass over the training
corpus and scores with all of them in one query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordvote.functions.arrays import array_sum
from wordvote.functions.scores import best_label
from wordvote.functions.text import (
    TOKENIZERS,
    split_on_spaces,
    split_on_whitespace,
    term_frequencies,
)
from wordvote.operators.checkpoints import materialize
from wordvote.operators.classification import UNSEEN_RULES, MultiRuleScorer, naive_bayes
from wordvote.operators.corpus import filter_labelled, whitespace_tokens, with_terms
from wordvote.operators.counted import CountedShards, get_count_matrix, log_likelihoods
from wordvote.operators.decisions import best_slots, deduplicate_documents
from wordvote.operators.evaluation import accuracy_by, is_correct
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import (
    Model,
    class_sizes,
    class_statistics,
    fit,
    sum_over_classes,
)
from wordvote.operators.partitions import partition_by_id, shuffling_into
from wordvote.operators.scorer import Scorer, assign_slots
from wordvote.operators.shards import Shard
from wordvote.operators.term_matrix import slot_weight_sql
from wordvote.tasks import Columns

PRIOR_KINDS = ("tokens", "documents")

_SLOTS_SCHEMA = "label long, predicted long"
# Sentinel slots for a label unknown to every model, and for the prediction of an empty model.
_NO_CLASS, _NO_PREDICTION = -1, -2


def cross_validate(corpus: DataFrame, n_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation by id, returning accuracy and vocabulary size per ``fold``."""
    with_folds = filter_labelled(corpus).withColumn(
        "fold", F.pmod("doc_id", F.lit(n_folds)).cast("int")
    )
    train_filters = {fold: F.col("fold") != fold for fold in range(n_folds)}
    models = _fit_subsets(with_folds, "fold", train_filters, scores_the_rest=True)
    documents = with_terms(with_folds, "doc_id", "label", "fold")
    predictions = naive_bayes(models).predict(documents, keep_unscored=True)
    return _with_vocab_size(accuracy_by(predictions, "fold"), models)


def learning_curve(
    training: DataFrame,
    held_out: DataFrame,
    percents: Sequence[int] = (5, 10, 25, 50, 100),
) -> DataFrame:
    """Return training size, vocabulary size and held-out accuracy per ``train_percent`` of ids."""
    training = filter_labelled(training)
    subsets = {percent: F.pmod("doc_id", F.lit(100)) < percent for percent in percents}
    models = _fit_subsets(training, "train_percent", subsets)
    predictions = _predict_per_model(held_out, models, list(subsets))
    accuracy = accuracy_by(
        _pad_with_settings(predictions, train_percent=percents), "train_percent"
    )
    sizes = _count_subsets(training, [], subsets).select(
        _stack_values({key: F.col(str(key)) for key in subsets}).alias(
            "train_percent", "n_train"
        )
    )
    curve = _with_vocab_size(sizes, models).join(accuracy, "train_percent")
    return curve.select(
        "train_percent", "n_train", "vocab_size", "n_docs", "n_right", "accuracy"
    )


def smoothing_sweep(
    training: DataFrame,
    held_out: DataFrame,
    alphas: Sequence[float] = (0.01, 0.1, 0.5, 1.0, 2.0),
) -> DataFrame:
    """Return held-out accuracy per smoothing constant ``alpha`` and ``prior_kind``.

    The likelihood is (n + alpha) / (Nc + alpha * V). The prior is the class's share of either
    tokens or documents.
    """
    alphas = [float(alpha) for alpha in alphas]
    model = fit(training)
    sizes, n_docs = class_sizes(training)
    slots = assign_slots(sizes.join_unskewed(model.class_totals))
    classes = slots.frame.toArrow().sort_by("slot")
    n_tokens = classes["n_tokens"].to_numpy()
    vocab_size = model.stats["vocab_size"]
    shares = n_tokens / n_tokens.sum(), classes["class_docs"].to_numpy() / n_docs
    log_priors = dict(zip(PRIOR_KINDS, np.log(shares)))

    def predict(shard: Shard) -> Columns:
        counts = get_count_matrix(shard, len(n_tokens))
        predicted = dict.fromkeys(
            product(alphas, log_priors), np.full(len(shard), _NO_PREDICTION)
        )
        for alpha in alphas if len(n_tokens) else ():
            scores = log_likelihoods(shard, counts, n_tokens, vocab_size, alpha)
            predicted |= {
                (alpha, kind): best_slots(log_priors[kind] + scores)
                for kind in log_priors
            }
        return _stack_predictions(shard, ["alpha", "prior_kind"], predicted)

    shards = _build_counted_shards(held_out, model, slots)
    predictions = shards.read(
        predict, f"alpha double, prior_kind string, {_SLOTS_SCHEMA}"
    )
    padded = _pad_with_settings(predictions, alpha=alphas, prior_kind=PRIOR_KINDS)
    return accuracy_by(padded, "alpha", "prior_kind")


def compare_scoring_modes(corpus: DataFrame, model: Model) -> DataFrame:
    """Count correct predictions and changes from the default per ``unseen`` rule and ``tokenizer``.

    One lookup of a document's terms serves both rules, and both tokenizers if their tokens match.
    This needs two sums per document and class, so partitions are sized by text volume.
    """
    scorer = MultiRuleScorer.of(model)
    corpus, n_partitions = partition_by_id(corpus)
    with shuffling_into(corpus.sparkSession, at_least=n_partitions):
        return materialize(_count_per_mode(_predict_per_tokenizer(corpus, scorer)))


def leave_one_out(corpus: DataFrame) -> DataFrame:
    """Run leave-one-out validation, flagging misclassified labelled documents as ``suspect``.

    No model is retrained. Removing a document changes only its own class's counts of its terms,
    that class's size, N, and V (by the terms unique to the document). Each is adjusted in the
    same term lookup that scores the document.
    """
    model = fit(corpus)
    classes = class_statistics(model).withColumns(
        {"bias": F.lit(0.0), "slope": F.lit(0.0)}
    )
    # Materialize so that no task runs this sort alongside the one that packs the weights.
    with_totals = materialize(
        model.term_counts.withColumn("total", sum_over_classes("n"))
    )
    counts = with_totals.withColumn("weight", F.log1p("n"))
    # Recover the term's count in the document's own class from its weight.
    n = f"rint(expm1({slot_weight_sql('slot')}))"
    scorer = Scorer.build(classes, counts, term_columns=["total"]).tallying(
        own_sum=[f"value * log1p({n} - value)"],
        own_terms=[f"double({n} = value AND total = value)"],
    )
    with_slots = assign_slots(model.class_totals.select("label")).join(
        filter_labelled(corpus), "left"
    )
    documents = materialize(
        with_terms(with_slots, "doc_id", "label", "slot", tokenizer=term_frequencies)
    )
    evidence = _sum_per_doc_id(
        scorer.evidence(documents), documents, "own_sum", "own_terms"
    )

    def score(class_stats: Column, weight_sum: Column) -> Column:
        is_own_class = class_stats["label"] == F.col("label")
        length = F.col("length")
        n_tokens = class_stats["n_tokens"] - F.when(is_own_class, length).otherwise(0)
        prior = n_tokens / (class_stats["total_tokens"] - length)
        denominator = n_tokens + class_stats["vocab_size"] - F.col("own_terms")
        weight_sum = F.when(is_own_class, F.col("own_sum")).otherwise(weight_sum)
        return F.when(
            n_tokens > 0, F.log(prior) + weight_sum - length * F.log(denominator)
        )

    scored = evidence.withColumn("scores", F.zip_with("classes", "sums", score))
    predictions = scored.select(
        "doc_id", "label", best_label("classes.label", "scores").alias("predicted")
    )
    return predictions.withColumn("suspect", ~is_correct())


def _predict_per_tokenizer(corpus: DataFrame, scorer: Scorer) -> DataFrame:
    """Predict with each ``tokenizer``, scoring a text only once if both yield the same tokens."""
    all_tokenizers = F.lit(list(TOKENIZERS))
    tokenizer = F.col("tokenizer")

    def tokenize(text: Column | str) -> Column:
        return F.when(tokenizer == "space", split_on_spaces(text)).otherwise(
            split_on_whitespace(text)
        )

    # A null tokenizer means the row applies to both.
    tokens_differ = split_on_spaces("text") != split_on_whitespace("text")
    exploded = corpus.withColumn(
        "tokenizer", F.explode_outer(F.when(tokens_differ, all_tokenizers))
    )
    documents = with_terms(exploded, "doc_id", "label", "tokenizer", tokenizer=tokenize)
    row_tokenizers = F.when(tokenizer.isNull(), all_tokenizers).otherwise(
        F.array(tokenizer)
    )
    return scorer.predict(documents, keep_unscored=True).withColumn(
        "tokenizer", F.explode(row_tokenizers)
    )


def _count_per_mode(predictions: DataFrame) -> DataFrame:
    is_default = (F.col("unseen") == "laplace") & (F.col("tokenizer") == "whitespace")
    has_one_text = F.size("modes") == len(UNSEEN_RULES) * len(TOKENIZERS)
    key = F.to_json(F.struct("doc_id", "label"))
    error_message = F.concat(F.lit("different texts share the key "), key)
    per_document = (
        predictions.groupBy("doc_id", "label")
        .agg(
            F.max(F.when(is_default, F.col("predicted"))).alias("default"),
            F.collect_list(F.struct("unseen", "tokenizer", "predicted")).alias("modes"),
        )
        .where(F.assert_true(has_one_text, error_message).isNull())
    )
    per_mode = per_document.select("doc_id", "label", "default", F.inline("modes"))
    return (
        _pad_with_settings(per_mode, unseen=UNSEEN_RULES, tokenizer=list(TOKENIZERS))
        .groupBy("unseen", "tokenizer")
        .agg(
            F.count("doc_id").alias("n_docs"),
            F.count_if(is_correct()).alias("n_right"),
            F.count_if(~F.col("predicted").eqNullSafe(F.col("default"))).alias(
                "n_changed"
            ),
        )
    )


def _sum_per_doc_id(evidence: DataFrame, corpus: DataFrame, *columns: str) -> DataFrame:
    """Replace each array column with its total over all rows of a ``doc_id``, or 0 for a null id.

    ``evidence`` is shuffled only if some id has multiple labels.
    """
    sums = {
        name: F.when(F.isnull("doc_id"), 0.0).otherwise(array_sum(name))
        for name in columns
    }
    ids = corpus.groupBy("doc_id").agg(
        (F.min("label") != F.max("label")).alias("is_shared")
    )
    if not ids.where("is_shared").isEmpty():
        sums = {
            name: F.sum(expr).over(Window.partitionBy("doc_id"))
            for name, expr in sums.items()
        }
    return evidence.withColumns(sums)


def _fit_subsets(
    corpus: DataFrame,
    key_col: str,
    subsets: Mapping[int, Column],
    scores_the_rest: bool = False,
) -> Model:
    """Fit a family of models, each on the documents that match its subset's filter.

    Set ``scores_the_rest`` if each model will score only the documents outside its subset. It then
    keeps only the counts of terms that occur in those documents.
    """
    wide_counts = materialize(
        _count_subsets(whitespace_tokens(corpus), ["label", "term"], subsets)
    )

    def unpivot_counts(
        df: DataFrame, keys: list[str], count_fn: Callable[[str], Column]
    ) -> DataFrame:
        counts = df.select(
            *keys, *(count_fn(str(key)).alias(str(key)) for key in subsets)
        )
        stacked = _stack_values({key: F.col(str(key)) for key in subsets})
        return counts.select(*keys, stacked.alias(key_col, "n")).where(F.col("n") > 0)

    def sum_by(group_col: str) -> DataFrame:
        sums = wide_counts.groupBy(group_col).agg(
            *(F.sum(str(key)).alias(str(key)) for key in subsets)
        )
        return unpivot_counts(sums, [group_col], F.col)

    def count_if_in_holdout(subset_col: str) -> Column:
        return F.when(
            sum_over_classes(subset_col) < sum_over_classes("n"), F.col(subset_col)
        )

    return Model(
        unpivot_counts(
            wide_counts,
            ["label", "term"],
            count_if_in_holdout if scores_the_rest else F.col,
        ),
        sum_by("label").withColumnRenamed("n", "n_tokens"),
        sum_by("term").drop("n"),
        by=(key_col,),
    )


def _predict_per_model(
    held_out: DataFrame, models: Model, keys: Sequence[int]
) -> DataFrame:
    """Return the ``label`` and ``predicted`` slots for each model and labelled document."""
    (key_col,) = models.by
    classes = materialize(class_statistics(models))
    slots = assign_slots(classes.select("label").distinct())
    n_tokens = {key: np.zeros(slots.n_rows) for key in keys}
    vocab_sizes = {}
    for row in slots.join(classes).collect():
        n_tokens[row[key_col]][row.slot], vocab_sizes[row[key_col]] = (
            row.n_tokens,
            row.vocab_size,
        )

    def predict(shard: Shard, key: int) -> np.ndarray:
        if key not in vocab_sizes:
            return np.full(len(shard), _NO_PREDICTION)
        counts = get_count_matrix(shard, len(n_tokens[key]), **{key_col: key})
        with np.errstate(divide="ignore"):
            log_priors = np.log(n_tokens[key] / n_tokens[key].sum())
        return best_slots(
            log_priors + log_likelihoods(shard, counts, n_tokens[key], vocab_sizes[key])
        )

    def predict_all(shard: Shard) -> Columns:
        return _stack_predictions(
            shard, [key_col], {(key,): predict(shard, key) for key in keys}
        )

    return _build_counted_shards(held_out, models, slots).read(
        predict_all, f"{key_col} int, {_SLOTS_SCHEMA}"
    )


def _build_counted_shards(
    held_out: DataFrame, model: Model, slots: Lookup
) -> CountedShards:
    """Deduplicate and shard the labelled documents, encoding each ``label`` as its slot."""
    documents = slots.join(
        deduplicate_documents(filter_labelled(held_out), "doc_id", "label"), "left"
    )
    label = F.coalesce("slot", F.lit(_NO_CLASS)).alias("label")
    cells = slots.join(model.term_counts).select(
        *model.by, "term", F.col("slot").cast("int"), "n"
    )
    return CountedShards(
        documents.select("doc_id", label, "text"), cells, cells, slots.n_rows
    )


def _stack_predictions(
    shard: Shard, setting_names: Sequence[str], predicted: Mapping[tuple, np.ndarray]
) -> Columns:
    """Stack a shard's predictions for all settings into one table, with setting columns first."""
    settings = {
        name: np.repeat(values, len(shard))
        for name, values in zip(setting_names, zip(*predicted))
    }
    labels = np.tile(shard.state["label"], len(predicted))
    return {
        **settings,
        "label": labels,
        "predicted": np.concatenate(list(predicted.values())),
    }


def _count_subsets(
    df: DataFrame, group_cols: list[str], subsets: Mapping[int, Column]
) -> DataFrame:
    """Count rows per group: the total as ``n``, and each subset in a column named after its key."""
    counts = (
        F.count_if(condition).alias(str(key)) for key, condition in subsets.items()
    )
    return df.groupBy(*group_cols).agg(F.count("*").alias("n"), *counts)


def _with_vocab_size(df: DataFrame, models: Model) -> DataFrame:
    joined = models.family_stats.join_unskewed(df, "left")
    return joined.select(*df.columns, F.zeroifnull("vocab_size").alias("vocab_size"))


def _stack_values(values: Mapping[int | str, Column]) -> Column:
    pairs = (part for key, value in values.items() for part in (F.lit(key), value))
    return F.stack(F.lit(len(values)), *pairs)


def _cross_join_settings(df: DataFrame, **settings: Sequence) -> DataFrame:
    """Repeat every row for each combination of values in a small grid of settings."""
    for name, values in settings.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def _pad_with_settings(predictions: DataFrame, **settings: Sequence) -> DataFrame:
    """Add a placeholder row per combination of settings, so that unused ones are still reported."""
    placeholders = _cross_join_settings(
        predictions.sparkSession.range(1, numPartitions=1), **settings
    ).drop("id")
    return predictions.unionByName(placeholders, allowMissingColumns=True)
