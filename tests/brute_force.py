"""Pure-Python reference implementation of the classifier, for checking results on small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable


def tokens(text: str | None) -> list[str]:
    return re.findall("[^ \t\n\r\f]+", text or "")


def train(corpus: Iterable[tuple]) -> dict[str, Counter]:
    """Return per-class term counts from (doc_id, label, text) rows."""
    counts = defaultdict(Counter)
    for _, label, text in corpus:
        if label is not None and tokens(text):
            counts[label].update(tokens(text))
    return counts


def model_to_count_rows(model: dict[str, Counter]) -> list[tuple]:
    return [
        (label, term, n)
        for label, counts in model.items()
        for term, n in counts.items()
    ]


def scores(model: dict[str, Counter], text: str | None) -> dict[str, float]:
    total_tokens = sum(counts.total() for counts in model.values())
    vocab_size = len(set().union(*model.values()))
    return {
        label: math.log(class_total / total_tokens)
        + math.fsum(
            math.log((counts[token] + 1) / (class_total + vocab_size))
            for token in tokens(text)
        )
        for label, counts in sorted(model.items())
        for class_total in [counts.total()]
    }


def predict(model: dict[str, Counter], text: str | None) -> tuple[str, float]:
    """Return the predicted class and the highest score."""
    class_scores = scores(model, text)
    max_score = max(class_scores.values())
    return (
        min(
            label for label, score in class_scores.items() if max_score - score <= 1e-9
        ),
        max_score,
    )
