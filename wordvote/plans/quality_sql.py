"""DuckDB SQL equivalents of the `wordvote.plans.quality` queries."""

from wordvote.plans import sql_parts as sql

_SCORES = sql.scores(sql.counts(), sql.LABELLED_TEST)
_PREDICTIONS = sql.top_predictions(_SCORES)
_TALLY = "count(doc_id) AS n_docs, count(*) FILTER (is_right) AS n_right"
_ACCURACY = f"{_TALLY}, n_right / nullif(n_docs, 0) AS accuracy"
# The next two fragments rely on the CTEs `trained` (term counts) and `tested` (documents).
_JUDGED = sql.with_correctness(
    "FROM tested", sql.predictions("FROM tested", "FROM trained")
)
_VOCAB_SIZE = (
    "(SELECT count(DISTINCT term) FROM trained WHERE trained.variant = s.variant)"
)

CONFUSION_MATRIX = f"""
SELECT label, predicted, count(*) AS n_docs,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
FROM ({_PREDICTIONS}) GROUP BY label, predicted"""

OVERALL_METRICS = f"""
WITH judged AS MATERIALIZED ({sql.with_correctness(sql.LABELLED_TEST, _PREDICTIONS)}
), guess AS ({sql.predictions("SELECT 0 AS variant, 0 AS doc_id, '' AS label, '' AS text")}
), outcomes AS (
    SELECT (SELECT count(*) FROM judged WHERE label = name AND is_right) AS tp,
        (SELECT count(*) FROM judged WHERE predicted = name AND NOT is_right) AS fp,
        (SELECT count(*) FROM judged WHERE label = name AND NOT is_right) AS fn
    FROM (SELECT label AS name FROM judged UNION SELECT predicted FROM judged)
    WHERE name IS NOT NULL
)
SELECT count(*) AS n_docs, avg(is_right::INT) AS accuracy,
    (SELECT avg(tp / greatest(tp + fp, 1)) FROM outcomes) AS macro_precision,
    (SELECT avg(tp / greatest(tp + fn, 1)) FROM outcomes) AS macro_recall,
    (SELECT avg(2 * tp / (2 * tp + fp + fn)) FROM outcomes) AS macro_f1,
    avg((label IN (SELECT predicted FROM guess))::INT) AS baseline_accuracy
FROM judged"""

ROC_AUC_BY_CLASS = f"""
WITH best_two AS (SELECT *, max(score, 2) OVER (PARTITION BY doc_id) AS best FROM ({_SCORES})
), leads AS (
    SELECT candidate, label = candidate AS is_positive,
        round(score - if(score = best[1], best[2], best[1]), 6) AS lead
    FROM best_two
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY candidate ORDER BY lead)
        + (count(*) OVER (PARTITION BY candidate, lead) - 1) / 2 AS mid_rank
    FROM leads
)
SELECT label, count(*) FILTER (is_positive) AS n_positive,
    count(*) FILTER (NOT is_positive) AS n_negative,
    (sum(mid_rank) FILTER (is_positive AND lead IS NOT NULL) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ({sql.class_stats(sql.counts())}) LEFT JOIN ranked ON candidate = label GROUP BY label"""

CALIBRATION_BINS = f"""
SELECT least(9, floor(10 * confidence + 1e-9))::INT AS conf_bin, count(*) AS n_docs,
    avg(confidence) AS mean_confidence, avg((predicted = label)::INT) AS accuracy
FROM ({_PREDICTIONS}) GROUP BY ALL"""

REJECT_THRESHOLDS = f"""
WITH swept AS (
    SELECT predicted, round(margin, 6) AS level, count(*) OVER from_here AS accepted,
        sum((predicted = label)::INT) OVER from_here AS hits, 100 * hits >= 95 * accepted AS is_good
    FROM ({_PREDICTIONS}) WINDOW from_here AS (PARTITION BY predicted ORDER BY round(margin,
        6) DESC)
)
SELECT predicted, count(*) AS n_docs, min(level) FILTER (is_good) AS min_margin,
    coalesce(arg_min(accepted, level) FILTER (is_good), 0) AS n_accepted,
    coalesce(arg_min(hits, level) FILTER (is_good), 0)::BIGINT AS n_right
FROM swept GROUP BY predicted"""

CROSS_VALIDATE = f"""
WITH tested AS (SELECT * REPLACE ((doc_id % 5 + 5) % 5 AS variant) FROM ({sql.TRAINING})
), other_folds AS (
    SELECT * REPLACE (unnest([fold FOR fold IN range(5) IF fold <> variant]) AS variant) FROM tested
), trained AS MATERIALIZED ({sql.counts("FROM other_folds")})
SELECT variant::INT AS fold, {_ACCURACY}, {_VOCAB_SIZE} AS vocab_size
FROM ({_JUDGED}) s GROUP BY variant"""

LEAVE_ONE_OUT = f"""
WITH terms AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY term) = 1 AS is_private
    FROM ({sql.term_frequencies(sql.TRAINING)})
), trained AS MATERIALIZED ({sql.counts()}
), sizes AS (
    SELECT d.variant, doc_id, d.label, coalesce(sum(tf), 0) AS length,
        count(*) FILTER (is_private) AS private_terms
    FROM ({sql.TRAINING}) d LEFT JOIN terms USING (doc_id) GROUP BY ALL
), others AS (
    SELECT variant, doc_id, s.label, c.label AS candidate, (c.label = s.label)::INT AS own,
        nc - own * length AS class_left, total - length AS total_left,
            v - private_terms AS terms_left
    FROM sizes s JOIN ({sql.class_stats("FROM trained")}) c USING (variant) WHERE class_left > 0
), class_scores AS (
    SELECT o.variant, doc_id, o.label, candidate, any_value(ln(class_left / total_left)) + coalesce(
        fsum(tf * ln((coalesce(n, 0) - own * tf + 1) / (class_left + terms_left))), 0) AS score
    FROM others o LEFT JOIN terms t USING (doc_id)
    LEFT JOIN trained m ON m.label = candidate AND m.term = t.term
    GROUP BY o.variant, doc_id, o.label, candidate
)
SELECT doc_id, label, predicted, NOT is_right AS suspect
FROM ({sql.with_correctness(sql.TRAINING, sql.top_predictions("FROM class_scores"))})"""

LEARNING_CURVE = f"""
WITH settings AS (SELECT unnest([5, 10, 25, 50, 100]) AS variant
), subsets AS (
    SELECT s.variant, label, text FROM ({sql.TRAINING})
    JOIN settings s ON (doc_id % 100 + 100) % 100 < s.variant
), trained AS MATERIALIZED ({sql.counts("FROM subsets")}
), tested AS (
    SELECT * REPLACE (unnest((SELECT list(variant) FROM settings)) AS variant)
    FROM ({sql.LABELLED_TEST})
)
SELECT variant AS train_percent,
    (SELECT count(*) FROM subsets WHERE subsets.variant = s.variant) AS n_train,
    {_VOCAB_SIZE} AS vocab_size, {_ACCURACY}
FROM settings s LEFT JOIN ({_JUDGED}) USING (variant) GROUP BY variant"""

_SMOOTHED_SCORES = sql.scores(
    "FROM trained",
    "FROM tested",
    log_likelihood="ln((coalesce(n, 0) + d.variant.alpha) / (nc + d.variant.alpha * v))",
    log_prior="""ln(if(d.variant.prior_kind = 'tokens', nc / total,
        (SELECT share FROM shares WHERE shares.label = c.label)))""",
)

SMOOTHING_SWEEP = f"""
WITH settings AS (
    SELECT {{alpha: alpha::DOUBLE, prior_kind: unnest(['tokens', 'documents'])}} AS variant
    FROM unnest([0.01, 0.1, 0.5, 1, 2]) AS alphas(alpha)
), shares AS (
    SELECT label, count(*) / sum(count(*)) OVER () AS share FROM ({sql.TRAINING}) GROUP BY label
), trained AS (
    SELECT * REPLACE (unnest((SELECT list(variant) FROM settings)) AS variant) FROM ({sql.counts()})
), tested AS (
    SELECT * REPLACE (unnest((SELECT list(variant) FROM settings)) AS variant)
    FROM ({sql.LABELLED_TEST})
)
SELECT variant.alpha AS alpha, variant.prior_kind AS prior_kind, {_ACCURACY}
FROM settings LEFT JOIN ({sql.with_correctness("FROM tested", sql.top_predictions(_SMOOTHED_SCORES))}) USING (variant)
GROUP BY variant"""

_EVERY_MODE = " UNION ALL ".join(
    f"""SELECT '{unseen}' AS unseen, '{tokenizer}' AS tokenizer, {_TALLY},
        count(*) FILTER (predicted IS DISTINCT FROM usual) AS n_changed
    FROM ({sql.with_correctness(sql.TEST, sql.top_predictions(
        sql.scores(sql.counts(), sql.TEST, sql.term_frequencies(sql.TEST, tokens_expr), likelihood_expr)
    ))}) LEFT JOIN by_default USING (doc_id)"""
    for unseen, likelihood_expr in (
        ("laplace", sql.LAPLACE),
        ("inverted", sql.INVERTED),
    )
    for tokenizer, tokens_expr in (
        ("whitespace", sql.WHITESPACE_TOKENS),
        ("space", sql.SPACE_TOKENS),
    )
)

COMPARE_SCORING_MODES = f"""
WITH by_default AS MATERIALIZED (SELECT doc_id, predicted AS usual FROM ({sql.predictions()}))
{_EVERY_MODE}"""

COMPARE_MODELS = f"""
SELECT label, count(*) AS n_docs, count(*) FILTER (s.is_right AND f.is_right) AS both_right,
    count(*) FILTER (s.is_right AND NOT f.is_right) AS only_stored_right,
    count(*) FILTER (f.is_right AND NOT s.is_right) AS only_fresh_right,
    count(*) FILTER (s.predicted IS DISTINCT FROM f.predicted) AS n_disagree
FROM ({sql.with_correctness(sql.LABELLED_TEST, sql.predictions(sql.TEST, sql.STORED_COUNTS))}) s
JOIN ({sql.with_correctness(sql.LABELLED_TEST, _PREDICTIONS)}) f USING (doc_id, label) GROUP BY label"""

DAILY_RETRAIN_BACKTEST = f"""
WITH queue AS (SELECT doc_id, text, {sql.utc_day("queued_at")} AS queued_day FROM ({sql.INCOMING})
), reviewed AS (
    SELECT *, {sql.utc_day("reviewed_at")} AS review_day
    FROM queue JOIN label_reviews USING (doc_id) WHERE label IS NOT NULL
), settings AS (SELECT DISTINCT queued_day AS variant FROM queue
), added AS (
    SELECT variant, doc_id, arg_max(label, (reviewed_at, review_id)) AS label, text
    FROM reviewed JOIN settings ON queued_day < variant AND review_day < variant GROUP BY ALL
), corpora AS (
    SELECT unnest((SELECT list(variant) FROM settings)) AS variant, doc_id, label, text
    FROM train_docs
    UNION ALL FROM added
), trained AS MATERIALIZED ({sql.counts("FROM corpora")}
), tested AS (
    SELECT queued_day AS variant, doc_id, arg_max(label, (reviewed_at, review_id)) AS label, text
    FROM reviewed GROUP BY ALL
)
SELECT variant AS queued_day,
    (SELECT count(*) FROM added WHERE added.variant = s.variant) AS n_added, {_TALLY}
FROM settings s LEFT JOIN ({_JUDGED}) USING (variant) GROUP BY variant"""

TRACE_MISTAKES = f"""
WITH counts AS MATERIALIZED ({sql.counts()}),
sizes AS MATERIALIZED ({sql.class_stats("FROM counts")}),
sides AS MATERIALIZED (
    SELECT doc_id AS mistake, unnest([predicted, label]) AS label, unnest([1, -1]) AS sign,
        len({sql.WHITESPACE_TOKENS}) AS size
    FROM ({sql.predictions()}) JOIN test_docs USING (doc_id, label) SEMI JOIN sizes USING (label)
    WHERE predicted <> label
), trained AS (
    SELECT doc_id, label, len({sql.WHITESPACE_TOKENS}) AS length FROM ({sql.TRAINING})
), by_sizes AS (
    SELECT doc_id, label, length = nc AS is_whole_class, count(mistake) AS n_mistakes,
        fsum(sign * ln(nc / nullif(nc - length, 0)))
            - fsum(sign * size * ln((nc + v) / (nc - length + v))) AS part
    FROM trained LEFT JOIN sizes USING (label) LEFT JOIN sides USING (label) GROUP BY ALL
), by_terms AS (
    SELECT own.doc_id, fsum(sign * used.tf * ln((n + 1) / (n - own.tf + 1))) AS part
    FROM ({sql.term_frequencies(sql.TRAINING)}) own JOIN counts USING (label, term)
    JOIN (
        SELECT sides.label, term, sign, tf
        FROM sides JOIN ({sql.term_frequencies(sql.TEST)}) ON mistake = doc_id
    ) used USING (label, term) GROUP BY ALL
), summed AS (
    SELECT *, coalesce(s.part, 0) + coalesce(t.part, 0) AS total
    FROM by_sizes s LEFT JOIN by_terms t USING (doc_id)
)
SELECT doc_id, label, n_mistakes,
    CASE WHEN is_whole_class THEN NULL WHEN abs(total) > 1e-6 THEN total ELSE 0 END AS blame
FROM summed"""
