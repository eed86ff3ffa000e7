"""DuckDB SQL equivalents of the `wordvote.plans.models` queries."""

from wordvote.plans import sql_parts as sql

_MODEL = f"WITH model AS ({sql.counts()}), sizes AS ({sql.class_stats('FROM model')})"

CLASS_TERM_COUNTS = f"SELECT label, term, n FROM ({sql.counts()})"

CLASS_TOTALS = """
SELECT label, sum(n)::BIGINT AS n_tokens FROM stored_counts WHERE n > 0 GROUP BY ALL"""

VOCABULARY = "SELECT DISTINCT term FROM stored_counts WHERE n > 0"

MODEL_STATS = """
SELECT coalesce(sum(n), 0)::BIGINT AS total_tokens, count(DISTINCT term) AS vocab_size
FROM stored_counts WHERE n > 0"""

CLASS_PRIORS = f"{_MODEL} SELECT label, nc / total AS prior FROM sizes"

TERM_LIKELIHOODS = f"""{_MODEL}
SELECT label, term, (n + 1) / (nc + v) AS prob FROM model JOIN sizes USING (label)"""

UNSEEN_WEIGHTS = f"""{_MODEL}
SELECT label, 1 / (nc + v) AS laplace_weight, nc + v AS inverted_weight FROM sizes"""

DISTINCTIVE_TERMS = f"""{_MODEL}, weighted AS (
    SELECT label, term, n, sum(n) OVER (PARTITION BY term) - n AS m,
        round(ln((n + 1) / (nc + v)) - ln((m + 1) / (total - nc + v)), 6) AS weight
    FROM model JOIN sizes USING (label)
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY weight DESC, term)::INT AS term_rank,
    term, n, weight
FROM weighted QUALIFY term_rank <= 20"""

CHI_SQUARE_TERMS = f"""
WITH holders AS (
    SELECT label, term, count(*)::HUGEINT AS a FROM ({sql.term_frequencies(sql.TRAINING)}) GROUP BY ALL
), sizes AS (
    SELECT label, count(*) AS class_docs, sum(count(*)) OVER () AS t FROM ({sql.TRAINING})
    GROUP BY label
), tables AS (
    SELECT label, term, t, a, sum(a) OVER (PARTITION BY term) - a AS b, class_docs - a AS c,
        t - a - b - c AS d
    FROM holders JOIN sizes USING (label)
), tied AS (
    SELECT label, term, a::BIGINT AS n_docs,
        round(t * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)),
            6) AS chi2
    FROM tables WHERE a * d > b * c
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY chi2 DESC, term)::INT AS term_rank,
    term, n_docs, chi2
FROM tied QUALIFY term_rank <= 100"""

CLASS_DIVERGENCE = f"""{_MODEL}, dense AS (
    SELECT label, term, n, (coalesce(n, 0) + 1) / (nc + v) AS p
    FROM sizes JOIN (SELECT DISTINCT variant, term FROM model) USING (variant)
    LEFT JOIN model USING (variant, label, term)
), pairs AS (
    SELECT one.label, other.label AS other_label, count(one.n + other.n) AS shared_terms,
        fsum(one.p * ln(one.p / other.p)) AS total
    FROM dense one JOIN dense other ON one.term = other.term AND one.label <> other.label
    GROUP BY ALL
)
SELECT label, other_label, shared_terms, if(total < 1e-9, 0, total) AS divergence FROM pairs"""

SAVE_MODEL = f"""{_MODEL}
SELECT 'term_counts' AS model_table, label, term, n FROM model
UNION ALL SELECT 'class_totals', label, NULL, nc::BIGINT FROM sizes
UNION ALL SELECT DISTINCT 'vocabulary', NULL, term, NULL FROM model"""

PRUNE_MODEL = f"""
WITH model AS (FROM ({sql.STORED_COUNTS}) QUALIFY sum(n) OVER (PARTITION BY term) >= 5)
SELECT label, term, n, (n + 1) / (nc + v) AS prob
FROM model JOIN ({sql.class_stats("FROM model")}) USING (label)"""

ADD_TRAINING_BATCH = f"""
SELECT label, term, coalesce(stored.n, 0) + coalesce(batch.n, 0) AS n,
    CASE WHEN stored.n IS NULL THEN 'inserted' WHEN batch.n IS NULL THEN 'unchanged' ELSE 'updated'
    END AS merge_status
FROM ({sql.STORED_COUNTS}) AS stored FULL JOIN ({sql.counts()}) batch USING (label, term)"""

UPDATE_MODEL_FROM_CHANGES = f"""
SELECT label, term, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after
FROM ({sql.counts()}) earlier FULL JOIN ({sql.counts(sql.CHANGED_CORPUS)}) later USING (label, term)
WHERE n_before <> n_after"""
