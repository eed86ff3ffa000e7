"""Reusable SQL fragments for building the DuckDB versions of the queries.

Each query builder returns a SELECT statement. Count and document tables have a ``variant`` column
that identifies the model and is 0 when there is only one.
"""

from __future__ import annotations

WHITESPACE_TOKENS = r"regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')"
SPACE_TOKENS = """CASE
    WHEN coalesce(text, '') = '' THEN ['']
    WHEN rtrim(text, ' ') = '' THEN []
    ELSE string_split(rtrim(text, ' '), ' ') END"""

LAPLACE = "ln((coalesce(n, 0) + 1) / (nc + v))"
INVERTED = "CASE WHEN n > 0 THEN ln((n + 1) / (nc + v)) ELSE ln(nc + v) END"

TRAINING = "SELECT 0 AS variant, * FROM train_docs WHERE label IS NOT NULL"
TEST = "SELECT 0 AS variant, * FROM test_docs"
LABELLED_TEST = f"{TEST} WHERE label IS NOT NULL"
INCOMING = "SELECT DISTINCT 0 AS variant, NULL::VARCHAR AS label, * FROM incoming_docs"

STORED_COUNTS = """
SELECT 0 AS variant, label, term, sum(n)::BIGINT AS n FROM stored_counts WHERE n > 0 GROUP BY ALL"""

CHANGED_CORPUS = """
WITH latest AS (
    SELECT * FROM corpus_changes WHERE change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT 0 AS variant, doc_id, label, text FROM train_docs ANTI JOIN latest USING (doc_id)
UNION ALL
SELECT 0, doc_id, label, text FROM latest WHERE change_kind = 'put'"""

UNPACKED_RECORDS = """
SELECT 0 AS variant, pack, record_key, split_part(record_key, ':', 1) AS label,
    substr(record_key, strpos(record_key, ':') + 1) AS doc_name, record_value AS text
FROM packed_records"""

# Casting a BLOB to text escapes backslashes and all bytes outside printable ASCII as \xNN.
FILE_LINES = r"""
WITH split AS (
    SELECT *, string_split(file_path, '/') AS segments,
        [line FOR line IN regexp_split_to_array(content::VARCHAR, '\\x0[AD]')
            IF line <> ''] AS lines
    FROM corpus_files
)
SELECT *, segments[1] AS pack, segments[2] AS label, segments[3] AS doc_name,
    [line FOR line IN lines IF regexp_full_match(line, '[a-zA-Z]+')] AS words,
    CASE
        WHEN len(segments) <> 3 OR list_contains(segments, '') THEN 'wrong_depth'
        WHEN len([s FOR s IN segments IF s[1] IN ('.', '_')]) > 0 THEN 'hidden'
        WHEN contains(file_path, ':') THEN 'colon'
    END AS path_problem
FROM split"""

CLEANED_FILES = f"""
SELECT pack, label, doc_name, array_to_string([word || ' ' FOR word IN words], '') AS text
FROM ({FILE_LINES}) WHERE path_problem IS NULL"""


def utc_day(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def tokens(documents: str, tokenizer: str = WHITESPACE_TOKENS) -> str:
    """Explode documents into one row per token, replacing ``text`` with ``term``."""
    return f"SELECT * EXCLUDE (text), unnest({tokenizer}) AS term FROM ({documents})"


def counts(documents: str = TRAINING, tokenizer: str = WHITESPACE_TOKENS) -> str:
    """Count terms in the labelled documents, returning variant, label, term and n."""
    return f"""
    SELECT variant, label, term, count(*) AS n FROM ({tokens(documents, tokenizer)})
    WHERE label IS NOT NULL GROUP BY ALL"""


def term_frequencies(documents: str, tokenizer: str = WHITESPACE_TOKENS) -> str:
    """Compute the term frequency ``tf`` of each term in each document."""
    return f"""
    SELECT variant, doc_id, label, term, count(*) AS tf FROM ({tokens(documents, tokenizer)})
    GROUP BY ALL"""


def class_stats(term_counts: str) -> str:
    """Compute each class's token count ``nc``, the overall ``total`` and vocabulary size ``v``."""
    return f"""
    WITH cells AS ({term_counts})
    SELECT * FROM (SELECT variant, label, sum(n)::DOUBLE AS nc FROM cells GROUP BY ALL)
    JOIN (
        SELECT variant, sum(n)::DOUBLE AS total, count(DISTINCT term) AS v FROM cells GROUP BY ALL
    ) USING (variant)"""


def scores(
    term_counts: str,
    documents: str,
    term_freqs: str | None = None,
    log_likelihood: str = LAPLACE,
    log_prior: str = "ln(nc / total)",
) -> str:
    """Compute each document's ``score`` for each ``candidate`` class by summing over its terms."""
    return f"""
    WITH model AS MATERIALIZED ({term_counts}), candidates AS ({class_stats("FROM model")})
    SELECT d.variant, d.doc_id, d.label, c.label AS candidate,
        any_value({log_prior}) + coalesce(fsum(tf * {log_likelihood}), 0) AS score
    FROM ({documents}) d
    JOIN candidates c ON c.variant = d.variant
    LEFT JOIN ({term_freqs or term_frequencies(documents)}) t ON (t.variant, t.doc_id) = (d.variant, d.doc_id)
    LEFT JOIN model m ON m.variant = d.variant AND m.label = c.label AND m.term = t.term
    GROUP BY d.variant, d.doc_id, d.label, c.label"""


def with_posteriors(class_scores: str) -> str:
    """Add each document's ``top`` score and each candidate's ``posterior`` probability."""
    return f"""
    SELECT *, exp(score - top) / sum(exp(score - top)) OVER (PARTITION BY variant,
        doc_id) AS posterior
    FROM (SELECT *, max(score) OVER (PARTITION BY variant, doc_id) AS top FROM ({class_scores}))"""


def top_predictions(class_scores: str) -> str:
    """Select each document's ``predicted`` class, ``score``, ``margin`` and ``confidence``."""
    return f"""
    SELECT variant, doc_id, label, min(candidate) FILTER (top - score <= 1e-9) AS predicted,
        max(score) AS score, coalesce(max(score) - max(score, 2)[2], 0) AS margin,
        max(posterior) AS confidence
    FROM ({with_posteriors(class_scores)}) GROUP BY variant, doc_id, label"""


def predictions(documents: str = TEST, term_counts: str | None = None) -> str:
    """Select the `top_predictions` for the given term counts, by default the training counts."""
    return top_predictions(scores(term_counts or counts(), documents))


def with_correctness(documents: str, doc_predictions: str) -> str:
    """Left join documents to their predictions, adding ``predicted`` and ``is_right``."""
    return f"""
    SELECT d.*, w.predicted, coalesce(w.predicted = d.label, false) AS is_right
    FROM ({documents}) d LEFT JOIN ({doc_predictions}) w USING (variant, doc_id)"""


def places(class_scores: str, count: int) -> str:
    """Select the scores of each document's top ``count`` classes, with the rank in ``place``.

    Each rank goes to the top prediction among the classes not yet ranked.
    """
    rank_ctes = ", ".join(f"""place_{rank} AS MATERIALIZED (
            SELECT doc_id, predicted AS candidate, {rank} AS place
            FROM ({top_predictions(f"FROM rest_{rank - 1}")})
        ), rest_{rank} AS (
            FROM rest_{rank - 1} ANTI JOIN place_{rank} USING (doc_id, candidate)
        )""" for rank in range(1, count + 1))
    ranked_union = " UNION ALL ".join(
        f"FROM place_{rank}" for rank in range(1, count + 1)
    )
    return f"""
    WITH rest_0 AS MATERIALIZED ({class_scores}), {rank_ctes}
    FROM ({with_posteriors("FROM rest_0")}) JOIN ({ranked_union}) USING (doc_id, candidate)"""
