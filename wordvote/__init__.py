"""Naive Bayes document classification on Spark.

    model = fit(training)                     # label, text
    predictions = classify(documents, model)  # doc_id, text -> doc_id, predicted, ...

The subpackages are layered in this order: `functions` (column expressions), `operators`
(DataFrame transformations), `sources` (file I/O), then `jobs`, `streaming` and `plans`. `tasks` and
`ragged` support the few operators that run NumPy code on the executors.
"""

from wordvote.operators.classification import (
    best_class,
    classify,
    score_documents,
    top_classes,
)
from wordvote.operators.corpus import (
    keep_word_lines,
    space_tokens,
    true_labels,
    whitespace_tokens,
)
from wordvote.operators.model import (
    Model,
    class_priors,
    class_term_counts,
    class_totals,
    fit,
    model_stats,
    term_likelihoods,
    unseen_weights,
    vocabulary,
)
from wordvote.session import build_session
from wordvote.sources.folders import read_corpus_dir
from wordvote.sources.models import load_model, save_model
from wordvote.sources.packs import read_corpus_seq, write_corpus_seq
from wordvote.sources.predictions import read_predictions, write_predictions
from wordvote.sources.tables import read_table

__all__ = [
    "Model",
    "best_class",
    "build_session",
    "class_priors",
    "class_term_counts",
    "class_totals",
    "classify",
    "fit",
    "keep_word_lines",
    "load_model",
    "model_stats",
    "read_corpus_dir",
    "read_corpus_seq",
    "read_predictions",
    "read_table",
    "save_model",
    "score_documents",
    "space_tokens",
    "term_likelihoods",
    "top_classes",
    "true_labels",
    "unseen_weights",
    "vocabulary",
    "whitespace_tokens",
    "write_corpus_seq",
    "write_predictions",
]
