"""DuckDB SQL equivalents of the `wordvote.plans.incoming` queries, with iterations unrolled."""

from wordvote.plans import sql_parts as sql

UNKNOWN_TERM_RATES = f"""
WITH marked AS (
    SELECT doc_id, term, term NOT IN (SELECT term FROM ({sql.counts()})) AS is_unknown
    FROM ({sql.tokens(sql.INCOMING)})
)
SELECT {sql.utc_day("queued_at")} AS queued_day, feed, count(DISTINCT doc_id) AS n_docs,
    count(term) AS n_tokens, count(*) FILTER (is_unknown) AS n_unknown,
    count(DISTINCT term) FILTER (is_unknown) AS n_unknown_terms,
    n_unknown / nullif(n_tokens, 0) AS unknown_rate
FROM ({sql.INCOMING}) LEFT JOIN marked USING (doc_id) GROUP BY queued_day, feed"""

REVIEW_QUEUE = f"""
WITH unreviewed AS (
    SELECT predicted, doc_id, round(margin, 6) AS margin FROM ({sql.predictions(sql.INCOMING)})
    WHERE doc_id NOT IN (SELECT doc_id FROM label_reviews WHERE label IS NOT NULL)
)
SELECT predicted, row_number() OVER (PARTITION BY predicted ORDER BY margin,
    doc_id)::INT AS queue_rank,
    doc_id, margin
FROM unreviewed QUALIFY queue_rank <= 25"""


def _next_shares_cte(i: int) -> str:
    adjusted_scores = f"""
    SELECT variant, doc_id, candidate, score - ln(prior) + ln(share) AS score
    FROM class_scores JOIN (FROM shares_{i} WHERE share > 0) s ON s.label = candidate"""
    return f"""shares_{i + 1} AS MATERIALIZED (
        SELECT label, prior, coalesce(avg(posterior), share) AS share
        FROM shares_{i} LEFT JOIN ({sql.with_posteriors(adjusted_scores)}) ON candidate = label
        GROUP BY label, prior, share
    )"""


ESTIMATE_CLASS_SHARES = f"""
WITH class_scores AS MATERIALIZED ({sql.scores(sql.counts(), sql.INCOMING)}
), shares_0 AS (SELECT label, nc / total AS prior, prior AS share FROM ({sql.class_stats(sql.counts())})
), {", ".join(map(_next_shares_cte, range(20)))}
SELECT label, prior, if(share < 1e-12, 0, share) AS class_share FROM shares_20"""


def _adapted_scores_sql(i: int) -> str:
    return sql.scores(
        f"FROM counts_{i}",
        "FROM queue",
        "FROM terms",
        "ln((coalesce(n, 0) + 1) / (nc + (FROM all_terms)))",
    )


def _next_expected_counts_cte(i: int) -> str:
    return f"""counts_{i + 1} AS MATERIALIZED (
        SELECT variant, label, term, fsum(n) AS n FROM (
            FROM counts_0 UNION ALL
            SELECT variant, candidate, term, posterior * tf
            FROM ({sql.with_posteriors(_adapted_scores_sql(i))}) JOIN terms USING (variant, doc_id)
        ) GROUP BY ALL
    )"""


EM_WITH_UNLABELLED = f"""
WITH queue AS MATERIALIZED ({sql.INCOMING}
), terms AS MATERIALIZED ({sql.term_frequencies("FROM queue")}
), counts_0 AS MATERIALIZED ({sql.counts()}
), all_terms AS (SELECT count(*) FROM (SELECT term FROM counts_0 UNION SELECT term FROM terms)
), {", ".join(map(_next_expected_counts_cte, range(5)))}
SELECT doc_id, predicted, confidence FROM ({sql.top_predictions(_adapted_scores_sql(5))})"""


def _pending_predictions_sql(i: int) -> str:
    corpus = f"""{sql.TRAINING} UNION ALL
        SELECT variant, doc_id, predicted, text FROM queue JOIN adopted_{i} USING (doc_id)"""
    return sql.predictions(
        f"FROM queue ANTI JOIN adopted_{i} USING (doc_id)", sql.counts(corpus)
    )


def _next_adopted_cte(i: int) -> str:
    return f"""adopted_{i + 1} AS MATERIALIZED (
        FROM adopted_{i} UNION ALL
        SELECT doc_id, {i + 1}, predicted FROM ({_pending_predictions_sql(i)}) WHERE margin >= 5
    )"""


SELF_TRAINING = f"""
WITH queue AS MATERIALIZED ({sql.INCOMING}
), adopted_0 AS (SELECT doc_id, 0 AS adopted_round, label AS predicted FROM queue WHERE false
), {", ".join(map(_next_adopted_cte, range(5)))}
FROM adopted_5 UNION ALL SELECT doc_id, NULL, predicted FROM ({_pending_predictions_sql(5)})"""

RETRAIN_AND_RELEASE = f"""
WITH verdicts AS (
    SELECT doc_id, arg_max(label, (reviewed_at, review_id)) AS verdict
    FROM label_reviews WHERE label IS NOT NULL GROUP BY doc_id
), corpora AS (
    SELECT 'current' AS variant, label, text FROM train_docs
    UNION ALL SELECT 'candidate', label, text FROM ({sql.CHANGED_CORPUS})
    UNION ALL SELECT 'candidate', verdict, text FROM ({sql.INCOMING}) JOIN verdicts USING (doc_id)
), both_models AS MATERIALIZED ({sql.counts("FROM corpora")}),
held_out AS (SELECT unnest(['current', 'candidate']) AS variant, * FROM test_docs),
decision AS MATERIALIZED (
    SELECT count(*) FILTER (variant = 'current') AS current_right,
        count(*) FILTER (variant = 'candidate') AS candidate_right,
        if(candidate_right >= current_right, 'candidate', 'current') AS released
    FROM ({sql.predictions("FROM held_out", "FROM both_models")}) WHERE predicted = label
), backlog AS MATERIALIZED (
    SELECT released AS variant, doc_id, label, text
    FROM ({sql.INCOMING}) ANTI JOIN verdicts USING (doc_id), decision
)
SELECT doc_id, predicted, score, released, current_right, candidate_right
FROM ({sql.predictions("FROM backlog", "FROM both_models")}), decision"""
