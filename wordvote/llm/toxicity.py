"""Toxicity scoring by the likelihood ratio of two Kneser-Ney language models, one per class.

Both are interpolated bigram models over all unigrams and bigrams in the labelled documents, and
both back off to the same shared counts. With D the discount, n the occurrence count, N(w) the
number of distinct words preceding w, and t the trust weight of an n-gram's class counts::

    P(w | v, class) = t * max(n(v w) - D, 0) / n(v)     + backoff mass * Q(w | v, class)
    Q(w | v, class) = P(w | v)                          + backoff mass * P(w | class)
    P(w | class)    = t * max(N(w) - D, 0) / sum of N   + backoff mass * P(w)

The shared P(w | v) and P(w) are estimated from the counts that the class models do not retain. The
trust weight is never 0, and approaches 1 with the evidence that the n-gram's frequency differs by
class. Rare n-grams therefore contribute, but their noise cannot outweigh a few insults. The
evidence must also hold for an n-gram's distinct context counts, so duplicates of one toxic document
have little effect on the weights of its harmless words.

The per-word log-likelihood ratio is calibrated to a probability by logistic regression. A training
document's own rare bigrams would bias its ratio towards its class, so the calibration would not
generalise to new text. It is therefore fitted on leave-one-out ratios, in which each occurrence of
an n-gram is scored with that occurrence removed from the n-gram's class counts.

The model is a table of arbitrary size, applied as described in `wordvote.llm.key_sums`.

Words are lower-cased, split on ASCII whitespace and punctuation, and identified by 32-bit hashes.
See `wordvote.llm.documents` for how irregular rows are handled. An empty text is scored on its end
token only. Unless both classes have examples, every document's score is the fraction of toxic
examples, or 0 if there are no labels.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.documents import (
    resolve_binary_labels,
    select_document_texts,
    exclude_documents,
)
from wordvote.llm.key_sums import KeyTable, find_frequency_cutoff
from wordvote.llm.words import WHITESPACE, split_words, mix64
from wordvote.operators.checkpoints import materialize, measure, releasing_shuffles
from wordvote.operators.lookup import HotKeys
from wordvote.ragged import Ragged, run_start_mask
from wordvote.session import get_broadcast_budget
from wordvote.tasks import (
    Batches,
    Columns,
    map_groups_in_batches,
    map_partitions,
    map_chunks,
    n_parts,
    pack_by_key,
    split_batches,
)

# Aggregating a bucket takes about 27 bytes of memory per byte of input text.
TEXT_BYTES_PER_BUCKET = 2**21
# Only buckets skewed by a very frequent bigram reach this size. They are merged incrementally.
ENTRIES_AT_ONCE = 2**19

# An n-gram key packs two word ids into one integer. Unigram keys use ANY_WORD as the first id.
BOUNDARY, ANY_WORD = 0, 1

# Occurrence and distinct context ("variety") counts for the non-toxic (0) and toxic (1) class.
_CLASSES = (0, 1)
_COUNTS = ["n_0", "n_1", "variety_0", "variety_1"]
# The trust weight of those counts, and its leave-one-out value for each class.
_TRUSTS = "trust float, trust_without_0 float, trust_without_1 float"
# Values quantized to these steps sum exactly, so results do not depend on row order.
_TRUST_STEP = 2.0**-16
_WEIGHT_STEP = 2.0**-40
_RATIO_STEPS_PER_NAT = 2000
# Size of one hot word across the four hash tables broadcast by a bigram-to-word join.
_BYTES_PER_HOT_WORD = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Smoothing and broadcast settings for the toxicity model.

    An n-gram's class counts get a trust weight of 1 given ``min_evidence`` nats of evidence that
    one class uses it more than ``min_lift`` times as often as the other. Each nat of shortfall
    divides the weight by e. ``max_expressions`` limits the number of n-grams broadcast to executors
    and does not affect scores.
    """

    discount: float = 0.75
    min_lift: float = 3.0
    min_evidence: float = 5.0
    max_expressions: int = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for all observed unigrams and bigrams, and the logistic calibration parameters.

    A text's log-likelihood ratio (toxic over non-toxic) is the sum of its unigram and bigram
    weights, plus ``unknown`` for each word.
    """

    weights: KeyTable
    unknown: float
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on all documents that ``labels`` (doc_id, label) marks as toxic (1) or not (0)."""
    resolved_labels = resolve_binary_labels(labels)
    examples = resolved_labels.inside(_sanitize_texts(docs))
    if not resolved_labels.fits:
        # The examples are read several times, and the join would shuffle the corpus each time.
        examples = materialize(examples, as_table=True)
    bytes_by_class = dict(
        examples.groupBy("label").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    n_bytes = sum(bytes_by_class.values())
    odds = bytes_by_class.get(1, 1) / bytes_by_class.get(0, 1)
    trusts = partial(_compute_trust_weights, odds=odds, settings=settings)

    n_buckets = n_parts(docs.sparkSession, n_bytes, TEXT_BYTES_PER_BUCKET)
    partial_counts = map_chunks(
        examples,
        partial(_count_tagged_pairs, n_buckets=n_buckets),
        "bucket long, pairs binary, tags binary, counts binary",
    )
    count_pairs = partial(_count_pairs, trusts=trusts, budget=ENTRIES_AT_ONCE)
    schema = f"key long, n_0 long, n_1 long, {_TRUSTS}"
    with releasing_shuffles(docs.sparkSession):
        pairs = materialize(
            map_groups_in_batches(partial_counts, ["bucket"], count_pairs, schema),
            as_table=True,
        )
        smoothed = _SmoothedCounts(pairs, trusts, settings.discount)
    loo_weights = smoothed.weights(settings.max_expressions, leave_one_out=True)
    calibration = _fit_logistic_curve(
        _compute_log_ratios(examples, loo_weights, smoothed.unknown)
    )
    loo_weights.release()
    return ToxicityModel(
        smoothed.weights(settings.max_expressions), smoothed.unknown, *calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (0 to 1), predicted (1 if score >= 0.5) and log_ratio per document."""
    score = 1 / (1 + F.exp(-(F.col("log_ratio") * model.slope + model.intercept)))
    return _compute_log_ratios(
        _sanitize_texts(docs), model.weights, model.unknown
    ).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, model).where(F.col("predicted") == 1)
    )


def word_ids(texts: pa.Array) -> Ragged:
    """Return each text's word ids, terminated by `BOUNDARY`."""
    hashes = split_words(pc.utf8_lower(texts), WHITESPACE + string.punctuation).hashes
    ids = np.maximum(hashes.values >> 32, ANY_WORD + 1).view(np.int64)
    return hashes.holding(ids).ending_in(BOUNDARY)


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return select_document_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _previous_word_ids(ids: Ragged) -> np.ndarray:
    shifted = np.roll(ids.values, 1)
    shifted[ids.offsets[:-1]] = BOUNDARY
    return shifted


def _count_tagged_pairs(batch: pa.RecordBatch, n_buckets: int) -> Columns:
    """Count bigrams by a 32-bit tag whose halves each hold 15 hash bits and the class bit.

    The upper half comes from the text's MinHash, which near-duplicates share, and the lower half
    from the word preceding the bigram.
    """
    ids = word_ids(batch["text"])
    prev_ids = ids.holding(_previous_word_ids(ids))
    pairs = prev_ids.values << 32 | ids.values
    context_ids = _previous_word_ids(prev_ids).view(np.uint64)
    pair_hashes = mix64(pairs.view(np.uint64))
    minhashes = np.repeat(
        ids.holding(mix64(pair_hashes + context_ids)).reduce(np.minimum), ids.lengths
    )
    classes = np.repeat(batch["label"].to_numpy().astype(np.uint64), ids.lengths)
    upper, lower = ((half << 1 | classes) & 0xFFFF for half in (minhashes, context_ids))
    tags = (upper << 16 | lower).astype(np.uint32)

    order = np.argsort(pair_hashes >> 32 << 32 | tags)
    run_starts = np.flatnonzero(run_start_mask(pairs[order], tags[order]))
    counts = np.diff(run_starts, append=len(order)).astype(np.uint32)
    first_idx = order[run_starts]
    buckets = (pair_hashes[first_idx] >> 32) * np.uint64(n_buckets) >> 32
    return pack_by_key(
        "bucket", buckets, pairs=pairs[first_idx], tags=tags[first_idx], counts=counts
    )


def _merge_bucket(bucket: Batches, budget: int) -> tuple[np.ndarray, ...]:
    """Concatenate a bucket's bigrams, tags and counts, compacting every ``budget`` new entries."""
    dtypes = {"pairs": np.int64, "tags": np.uint32, "counts": np.uint32}
    chunks, n_unmerged = [], 0
    for batch in split_batches(bucket, "pairs", budget * np.dtype(np.int64).itemsize):
        chunks.append(
            [
                Ragged.from_binary(batch[name], dtype).values
                for name, dtype in dtypes.items()
            ]
        )
        n_unmerged += len(chunks[-1][0])
        if n_unmerged > budget:
            chunks = [_compact_pair_counts(*map(np.concatenate, zip(*chunks)))]
            n_unmerged = 0
    return tuple(map(np.concatenate, zip(*chunks)))


def _compact_pair_counts(
    pairs: np.ndarray, tags: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compact the counts to at most 2**17 entries per bigram, regardless of its frequency.

    Aggregation only needs a bigram's total per upper tag half, and its distinct lower halves.
    """
    pair_codes = pd.factorize(pairs)[0] << 16
    text_keys = pair_codes | tags >> 16
    context_keys = pair_codes | tags & 0xFFFF
    has_total = ~pd.Index(text_keys).duplicated()
    totals = np.zeros(len(pairs), np.int64)
    totals[has_total] = np.bincount(pd.factorize(text_keys)[0], counts)
    keep_mask = has_total | ~pd.Index(context_keys).duplicated()
    return pairs[keep_mask], tags[keep_mask], totals[keep_mask]


def _count_pairs(bucket: Batches, trusts: partial, budget: int) -> Columns:
    """Compute the class counts and trust weights of all bigrams in a bucket.

    A bigram's variety is the greater of its number of distinct preceding words and the effective
    number of texts containing it. The latter is the inverse Simpson index, so a cluster of
    near-duplicates counts as roughly one text.
    """
    pairs, tags, occurrences = _merge_bucket(bucket, budget)
    pair_codes, pairs = pd.factorize(pairs)

    def sum_by_class(keys: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return (
            np.bincount(keys >> 16 << 1 | keys & 1, values, 2 * len(pairs))
            .reshape(-1, 2)
            .T
        )

    text_codes, text_keys = pd.factorize(pair_codes << 16 | tags >> 16)
    counts_per_text = np.bincount(text_codes, occurrences)
    n = sum_by_class(text_keys, counts_per_text)
    n_texts = np.rint(n**2 / np.maximum(sum_by_class(text_keys, counts_per_text**2), 1))
    variety = np.maximum(
        sum_by_class(pd.unique(pair_codes << 16 | tags & 0xFFFF)), n_texts
    )
    n_0, n_1 = n.astype(np.int64)
    return {"key": pairs, "n_0": n_0, "n_1": n_1, **trusts(np.vstack([n, variety]))}


def _compute_trust_weights(
    counts: np.ndarray, odds: float, settings: ToxicitySettings
) -> Columns:
    """Return `_TRUSTS` columns: the fraction of each n-gram's discounted counts kept per class."""

    def compute_trust(held_out: list[int]) -> np.ndarray:
        n = np.maximum(counts[:2] - np.array(held_out)[:, None], 0)
        evidence = _compute_evidence(
            [*n, *np.minimum(counts[2:], n)], odds, settings.min_lift
        )
        shortfall = np.maximum(settings.min_evidence - evidence, 0)
        return np.ceil(np.exp(-shortfall) / _TRUST_STEP) * _TRUST_STEP

    return {"trust": compute_trust([0, 0])} | {
        f"trust_without_{c}": compute_trust([1 - c, c]) for c in _CLASSES
    }


def _compute_evidence(
    counts: list[np.ndarray], odds: float, min_lift: float
) -> np.ndarray:
    """Compute the binomial log-likelihood ratio for a lift above ``min_lift``, in either direction.

    The ratio is computed for both occurrence and distinct context counts, and the smaller is used.
    """

    def one_sided_llr(
        n_class: np.ndarray, n_other: np.ndarray, null_odds: float
    ) -> np.ndarray:
        llr = np.zeros(len(n_class))
        excess_idx = np.flatnonzero(n_class > n_other * null_odds)
        n_class = n_class[excess_idx]
        n_other = n_other[excess_idx]
        expected_other = (n_class + n_other) / (1 + null_odds)
        llr[excess_idx] = n_class * np.log(n_class / expected_other / null_odds)
        llr[excess_idx] += n_other * np.log(np.maximum(n_other, 1) / expected_other)
        return llr

    n_0, n_1, variety_0, variety_1 = counts
    toxic_odds = min_lift * odds
    non_toxic_odds = min_lift / odds
    return np.maximum(
        np.minimum(
            one_sided_llr(n_1, n_0, toxic_odds),
            one_sided_llr(variety_1, variety_0, toxic_odds),
        ),
        np.minimum(
            one_sided_llr(n_0, n_1, non_toxic_odds),
            one_sided_llr(variety_0, variety_1, non_toxic_odds),
        ),
    )


class _SmoothedCounts:
    """Smoothed bigram and unigram counts, from which the model weights are derived.

    Per word and class, ``alone`` is the unigram probability and ``free`` is the backoff mass: the
    count not retained by bigrams starting with the word. ``discounts`` is what remains of both
    classes' backoff mass after subtracting the shared bigram counts. Weights are computed on demand
    because they would take more storage than the counts.
    """

    def __init__(self, pairs: DataFrame, trusts: partial, discount: float):
        self._discount = discount
        first = F.shiftrightunsigned("key", 32)
        second = F.col("key").bitwiseAND(0xFFFFFFFF)
        self._pairs = pairs.withColumns({"first": first, "second": second})
        words, sums = measure(
            _count_words(self._pairs.withColumns(self._shares()), trusts),
            as_table=True,
            **{f"variety_{c}": F.zeroifnull(F.sum(f"variety_{c}")) for c in _CLASSES},
            **{
                f"retained_{c}": F.zeroifnull(F.sum(self._retained(c)))
                for c in _CLASSES
            },
        )
        self._totals = [max(sums[f"variety_{c}"], 1) for c in _CLASSES]
        self._backoff = [1 - sums[f"retained_{c}"] / self._totals[c] for c in _CLASSES]
        # Reserve one count for out-of-vocabulary words.
        self._n_shared = (
            sum(sums[f"variety_{c}"] - sums[f"retained_{c}"] for c in _CLASSES) + 1
        )
        self.unknown = float(np.log(self._backoff[1] / self._backoff[0]))

        backoff_mass = {
            f"free_{c}": F.col(f"n_{c}") - F.col(f"kept_{c}") for c in _CLASSES
        }
        backoff_shares = {
            f"free_share_{c}": F.try_divide(backoff_mass[f"free_{c}"], f"n_{c}")
            for c in _CLASSES
        }
        discounts = sum(backoff_mass.values()) - F.col("passed")
        self._words = words.withColumns(
            {**backoff_mass, **backoff_shares, "discounts": discounts}
        )
        first_words = self._words.select(
            F.col("word").alias("first"), *backoff_mass, "discounts"
        )
        unigram_probs = (self._alone(c).alias(f"alone_{c}") for c in _CLASSES)
        second_words = self._words.select(F.col("word").alias("second"), *unigram_probs)
        n_hot = get_broadcast_budget(words.sparkSession) // _BYTES_PER_HOT_WORD
        is_hot, _ = find_frequency_cutoff(_with_total_count(words), n_hot)
        hot_words = materialize(_with_total_count(words).where(is_hot).select("word"))
        self._halves = [
            HotKeys(hot_words.toDF(df.columns[0]), df)
            for df in (first_words, second_words)
        ]

    def weights(self, max_broadcast_keys: int, leave_one_out: bool = False) -> KeyTable:
        """Compute the ``weight`` of every n-gram.

        With ``leave_one_out``, the keys match those of `_extract_class_ngram_keys`.

        A unigram's weight covers backing off both to and from the word, since it starts as many
        bigrams in a text as it ends. A bigram's weight is the added contribution of its own counts.
        """
        prepare_counts = _leave_one_out_counts if leave_one_out else _with_total_count
        words = prepare_counts(self._words)
        pairs = prepare_counts(self._pairs)
        key_counts = words.select("key", "n").unionByName(pairs.select("key", "n"))
        for word_lookup in self._halves:
            pairs = word_lookup.join(pairs)

        def backoff_log_prob(c: int) -> Column:
            log_backoff = F.when(
                F.col(f"n_{c}") > 0, F.log(f"free_share_{c}")
            ).otherwise(0)
            return F.log(self._alone(c)) + log_backoff

        def bigram_log_gain(c: int) -> Column:
            kept_ratio = F.zeroifnull(F.try_divide(f"kept_{c}", f"free_{c}"))
            counts = kept_ratio * (F.col("free_0") + F.col("free_1")) + F.col("passed")
            return F.log1p(counts / F.col("discounts") / F.col(f"alone_{c}"))

        def select_weights(df: DataFrame, weight: Column) -> DataFrame:
            quantized = F.rint(weight / _WEIGHT_STEP) * _WEIGHT_STEP
            return df.select("key", "n", quantized.alias("weight"))

        word_weights = select_weights(
            words, backoff_log_prob(1) - backoff_log_prob(0) - self.unknown
        )
        pair_weights = select_weights(
            pairs.withColumns(self._shares()), bigram_log_gain(1) - bigram_log_gain(0)
        )
        return KeyTable.of(
            word_weights.unionByName(pair_weights), max_broadcast_keys, key_counts
        )

    def _discounted(self, count: str) -> Column:
        return F.greatest(F.col(count) - self._discount, F.lit(0.0))

    def _shares(self) -> dict[str, Column]:
        """Split a bigram's discounted counts into per-class (``kept``) and shared (``passed``)."""
        counts = [self._discounted(f"n_{c}") for c in _CLASSES]
        trust = F.col("trust")
        kept_cols = {f"kept_{c}": counts[c] * trust for c in _CLASSES}
        return kept_cols | {"passed": sum(counts) * (1.0 - trust)}

    def _retained(self, c: int) -> Column:
        return self._discounted(f"variety_{c}") * F.col("trust")

    def _alone(self, c: int) -> Column:
        shared_count = sum(
            F.col(f"variety_{label}") - self._retained(label) for label in _CLASSES
        )
        return (
            self._retained(c) / self._totals[c]
            + self._backoff[c] * shared_count / self._n_shared
        )


def _count_words(pairs: DataFrame, trusts: partial) -> DataFrame:
    """Aggregate bigrams into a key, class counts and trust weights per ``word``.

    Also sums the ``kept`` and ``passed`` counts of the bigrams that start with the word.
    """
    second_word_cols = {f"n_{c}": F.col(f"n_{c}") for c in _CLASSES}
    second_word_cols |= {
        f"variety_{c}": (F.col(f"n_{c}") > 0).cast("long") for c in _CLASSES
    }
    first_word_cols = ["kept_0", "kept_1", "passed"]
    exploded = pairs.select(
        "*", F.posexplode(F.array("first", "second")).alias("closes", "word")
    )
    counts = exploded.groupBy("word").agg(
        F.col("word").bitwiseOR(ANY_WORD << 32).alias("key"),
        *(
            F.sum(value * F.col("closes")).alias(name)
            for name, value in second_word_cols.items()
        ),
        *(
            F.sum(F.col(name) * (1 - F.col("closes"))).alias(name)
            for name in first_word_cols
        ),
    )

    def add_trust_weights(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            trust_cols = trusts(np.stack([batch[name].to_numpy() for name in _COUNTS]))
            yield dict(zip(batch.column_names, batch.columns), **trust_cols)

    return map_partitions(
        counts, add_trust_weights, f"{counts.schema.toDDL()}, {_TRUSTS}"
    )


def _with_total_count(expressions: DataFrame) -> DataFrame:
    return expressions.withColumn("n", F.col("n_0") + F.col("n_1"))


def _leave_one_out_counts(expressions: DataFrame) -> DataFrame:
    """Return one row per n-gram and class it occurs in, with that class's count decremented.

    An n-gram that occurs only once becomes out-of-vocabulary and is dropped.
    """
    repeated = expressions.where(F.col("n_0") + F.col("n_1") > 1)
    is_toxic = F.col("label") == 1
    loo_counts = {
        c: F.col(f"n_{c}") - (F.col("label") == c).cast("long") for c in _CLASSES
    }
    updated_cols = {
        "key": F.col("key").bitwiseXOR(-F.col("label")),
        "n": F.when(is_toxic, F.col("n_1")).otherwise(F.col("n_0")),
        "trust": F.when(is_toxic, F.col("trust_without_1")).otherwise(
            F.col("trust_without_0")
        ),
        **{f"n_{c}": loo_counts[c] for c in _CLASSES},
    }
    if "variety_0" in expressions.columns:
        updated_cols |= {
            f"variety_{c}": F.least(f"variety_{c}", loo_counts[c]) for c in _CLASSES
        }
    by_class = repeated.withColumn("label", F.explode(F.lit(list(_CLASSES))))
    return by_class.withColumns(updated_cols).where(F.col("n") > 0)


def _extract_ngram_keys(batch: pa.RecordBatch) -> tuple[Ragged, Columns]:
    """Return two keys per word and end token: the bigram ending in it, and its unigram."""
    ids = word_ids(batch["text"])
    keys = np.column_stack(
        [_previous_word_ids(ids) << 32 | ids.values, ANY_WORD << 32 | ids.values]
    )
    return Ragged(keys.ravel(), 2 * ids.offsets), {"n_words": ids.lengths}


def _extract_class_ngram_keys(batch: pa.RecordBatch) -> tuple[Ragged, Columns]:
    """Like `_extract_ngram_keys` for labelled texts, with toxic texts' keys bitwise inverted."""
    keys, doc_cols = _extract_ngram_keys(batch)
    xor_masks = np.repeat(-batch["label"].to_numpy(), keys.lengths)
    return keys.holding(keys.values ^ xor_masks), {**doc_cols, "label": batch["label"]}


def _compute_log_ratios(
    texts: DataFrame, weights: KeyTable, unknown_weight: float
) -> DataFrame:
    """Average each document's ``log_ratio`` over its words and end token, keeping any ``label``."""
    if "label" in texts.columns:
        sums = weights.sums(texts, _extract_class_ngram_keys, "n_words long, label int")
    else:
        sums = weights.sums(texts, _extract_ngram_keys, "n_words long")
    return sums.withColumn(
        "log_ratio", F.col("weight") / F.col("n_words") + unknown_weight
    )


def _fit_logistic_curve(examples: DataFrame) -> tuple[float, float]:
    """Fit the logistic slope and intercept by Newton's method on a histogram of the log ratios."""
    ratio_bin = F.round(F.asinh("log_ratio") * _RATIO_STEPS_PER_NAT).alias("step")
    histogram = examples.groupBy(ratio_bin, "label").count()
    bins, labels, counts = np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    toxic_rate = (labels @ counts) / max(counts.sum(), 1)
    if toxic_rate in (0, 1):
        return 0.0, float("inf") if toxic_rate else float("-inf")

    ratios = np.sinh(bins / _RATIO_STEPS_PER_NAT)
    features = np.column_stack([ratios, np.ones(len(ratios))])
    # A small L2 penalty keeps the slope finite when the classes are perfectly separable.
    penalty = np.diag([1 / _RATIO_STEPS_PER_NAT**2, 0])

    def loss(coefs: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coefs))
        return counts @ log_losses + coefs @ penalty @ coefs / 2

    coefs = np.array([0, np.log(toxic_rate / (1 - toxic_rate))])
    while True:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + penalty @ coefs
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + penalty
        direction = np.linalg.lstsq(hessian, gradient)[0]
        candidate = min(
            (coefs - direction / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(candidate) >= loss(coefs) - 1e-9:
            return float(coefs[0]), float(coefs[1])
        coefs = candidate
