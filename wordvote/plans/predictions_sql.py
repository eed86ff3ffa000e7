"""DuckDB SQL equivalents of the `wordvote.plans.predictions` queries."""

from wordvote.plans import sql_parts as sql
from wordvote.plans.models_sql import CHI_SQUARE_TERMS

_TEST_SCORES = sql.scores(sql.counts(), sql.TEST)
_PROSE = "SELECT 0 AS variant, doc_id, lang AS label, text FROM documents"
_WORDS_AND_PAIRS = f"""list_transform([{sql.WHITESPACE_TOKENS}],
    lambda words: words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])[1]"""
# DuckDB has no built-in CRC-32, so compute it bitwise. 3988292384 is the reflected polynomial.
_CRC32_OF_HEX = """xor(4294967295, list_reduce(
    [('0x' || digits[i : i + 1])::BIGINT FOR i IN range(1, len(digits), 2)],
    lambda crc, byte: list_reduce(
        range(8), lambda rest, bit: xor(rest >> 1, (rest & 1) * 3988292384), xor(crc, byte)),
    4294967295))"""
_BUCKETS = f"""
[{_CRC32_OF_HEX} % 262144 FOR digits IN [hex(word) FOR word IN {sql.WHITESPACE_TOKENS}]]"""


def _best_prediction_sql(class_scores: str) -> str:
    return f"SELECT doc_id, predicted, score FROM ({sql.top_predictions(class_scores)})"


CLASSIFY_HELD_OUT_DOCUMENTS = f"""
SELECT doc_id, predicted FROM ({
    sql.predictions(f"{_PROSE} WHERE doc_id % 5 = 0", sql.counts(f"{_PROSE} WHERE doc_id % 5 <> 0"))
})"""

CLASSIFY_TABLE = f"SELECT doc_id, predicted FROM ({sql.predictions()})"

CLASSIFY_WITH_STORED_MODEL = f"""
SELECT doc_id, predicted FROM ({sql.predictions(sql.TEST, sql.STORED_COUNTS)})"""

SCORE_DOCUMENTS = f"SELECT doc_id, candidate, score FROM ({_TEST_SCORES})"

BEST_CLASS = _best_prediction_sql(_TEST_SCORES)

WRITE_PREDICTIONS = (
    f"SELECT doc_id::VARCHAR AS doc_name, predicted FROM ({sql.predictions()})"
)

TOP_CLASSES = f"""
SELECT doc_id, place AS class_rank, candidate, if(posterior < 1e-12, 0, posterior) AS posterior
FROM ({sql.places(_TEST_SCORES, 3)})"""

EXPLAIN_PREDICTIONS = f"""
WITH trained AS ({sql.counts()}), likelihoods AS (
    SELECT doc_id, t.term, tf, place, candidate, (coalesce(n, 0) + 1) / (nc + v) AS p
    FROM ({sql.places(_TEST_SCORES, 2)}) JOIN ({sql.term_frequencies(sql.TEST)}) t USING (doc_id)
    JOIN ({sql.class_stats("FROM trained")}) c ON c.label = candidate
    LEFT JOIN trained m ON m.label = candidate AND m.term = t.term
), weighted AS (
    SELECT doc_id, arg_min(candidate, place) AS predicted, arg_max(candidate, place) AS runner_up,
        term, round(tf * ln(arg_min(p, place) / arg_max(p, place)), 6) AS weight
    FROM likelihoods GROUP BY doc_id, term, tf HAVING count(*) = 2
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term)::INT AS term_rank,
    predicted, runner_up, term, weight
FROM weighted QUALIFY term_rank <= 3"""

RESCORE_AFTER_CHANGES = f"""
SELECT doc_id, earlier.predicted AS predicted_before, later.predicted AS predicted_after,
    predicted_before IS DISTINCT FROM predicted_after AS changed
FROM test_docs LEFT JOIN ({sql.predictions()}) earlier USING (doc_id)
LEFT JOIN ({sql.predictions(sql.TEST, sql.counts(sql.CHANGED_CORPUS))}) later USING (doc_id)"""

CLASSIFY_WITH_BIGRAMS = _best_prediction_sql(
    sql.scores(
        sql.counts(sql.TRAINING, _WORDS_AND_PAIRS),
        sql.TEST,
        sql.term_frequencies(sql.TEST, _WORDS_AND_PAIRS),
    )
)

CLASSIFY_HASHED_TERMS = _best_prediction_sql(
    sql.scores(
        sql.counts(sql.TRAINING, _BUCKETS),
        sql.TEST,
        sql.term_frequencies(sql.TEST, _BUCKETS),
    )
)

CLASSIFY_SELECTED_TERMS = (
    f"WITH selected AS MATERIALIZED ({CHI_SQUARE_TERMS}) "
    + _best_prediction_sql(
        sql.scores(
            f"FROM ({sql.counts()}) SEMI JOIN selected USING (term)",
            sql.TEST,
            f"FROM ({sql.term_frequencies(sql.TEST)}) SEMI JOIN selected USING (term)",
        )
    )
)

CLASSIFY_TFIDF = f"""
WITH rarity AS MATERIALIZED (
    SELECT term, ln((SELECT count(*) + 1 FROM ({sql.TRAINING})) / count(*)) AS idf
    FROM ({sql.term_frequencies(sql.TRAINING)}) GROUP BY term
) """ + _best_prediction_sql(
    sql.scores(
        f"""SELECT variant, label, term, fsum(ln(1 + tf) * idf) AS n
        FROM ({sql.term_frequencies(sql.TRAINING)}) JOIN rarity USING (term) GROUP BY ALL""",
        sql.TEST,
        f"""SELECT variant, doc_id, term, ln(1 + tf) * idf AS tf
        FROM ({sql.term_frequencies(sql.TEST)}) JOIN rarity USING (term)""",
    )
)

CLASSIFY_COMPLEMENT = _best_prediction_sql(
    sql.scores(
        sql.counts(),
        sql.TEST,
        f"""FROM ({sql.term_frequencies(sql.TEST)})
        JOIN (SELECT term, sum(n) AS everywhere FROM ({sql.counts()}) GROUP BY term)
            USING (term)""",
        log_likelihood="-ln((everywhere - coalesce(n, 0) + 1) / (total - nc + v))",
        log_prior="0",
    )
)

CLASSIFY_BERNOULLI = f"""
WITH holders AS (
    SELECT variant, label, term, count(*) AS d FROM ({sql.term_frequencies(sql.TRAINING)})
    GROUP BY variant, label, term QUALIFY sum(count(*)) OVER (PARTITION BY term) >= 5
), sizes AS (
    SELECT variant, label, count(*) AS dc, count(*) / sum(count(*)) OVER () AS share
    FROM ({sql.TRAINING}) GROUP BY variant, label
), chances AS (
    SELECT label, term, (coalesce(d, 0) + 1) / (dc + 2) AS p
    FROM sizes JOIN (SELECT DISTINCT variant, term FROM holders) USING (variant)
    LEFT JOIN holders USING (variant, label, term)
), lacking_all AS (
    SELECT variant, label, ln(share) + coalesce(fsum(ln(1 - p)), 0) AS base
    FROM sizes LEFT JOIN chances USING (label) GROUP BY variant, label, share
), class_scores AS (
    SELECT d.variant, d.doc_id, d.label, c.label AS candidate,
        base + coalesce(fsum(ln(p) - ln(1 - p)), 0) AS score
    FROM ({sql.TEST}) d JOIN lacking_all c USING (variant)
    LEFT JOIN ({sql.term_frequencies(sql.TEST)}) t USING (doc_id)
    LEFT JOIN chances ON chances.label = c.label AND chances.term = t.term
    GROUP BY d.variant, d.doc_id, d.label, c.label, base
) {_best_prediction_sql("FROM class_scores")}"""

CLASSIFY_MULTI_LABEL = f"""
WITH filed AS MATERIALIZED (
    SELECT variant, pack, doc_name, text, list(DISTINCT label) AS label,
        row_number() OVER () AS doc_id
    FROM ({sql.UNPACKED_RECORDS}) WHERE contains(record_key, ':')
    GROUP BY variant, pack, doc_name, text
), training AS ({sql.term_frequencies("FROM filed WHERE pack = 'training'")}
), cells AS (
    SELECT variant, candidate, term, sum(if(candidate IN label, tf, 0)) AS n,
        sum(if(candidate IN label, 0, tf)) AS m
    FROM training JOIN (SELECT DISTINCT variant, unnest(label) AS candidate FROM training)
        USING (variant)
    GROUP BY ALL
), sizes AS (
    SELECT variant, candidate, sum(n) AS p, sum(m) AS r, count(*) AS v FROM cells
    GROUP BY ALL HAVING p > 0 AND r > 0
), odds AS (
    SELECT doc_name, doc_id, candidate, ln(p / r) + coalesce(fsum(
        tf * (ln((coalesce(n, 0) + 1) / (p + v)) - ln((coalesce(m, 0) + 1) / (r + v)))
    ), 0) AS score
    FROM filed JOIN sizes USING (variant)
    LEFT JOIN ({sql.term_frequencies("FROM filed")}) USING (doc_id)
    LEFT JOIN cells USING (candidate, term)
    WHERE pack = 'test' GROUP BY doc_name, doc_id, candidate, p, r
)
SELECT doc_name, candidate AS label, max(score) AS log_odds FROM odds
GROUP BY ALL HAVING log_odds > 1e-9"""
