"""DuckDB reference queries for `wordvote.plans.corpora`."""

from wordvote.plans import sql_parts as sql

KEEP_WORD_LINES = sql.CLEANED_FILES

WHITESPACE_TOKENS = f"""
SELECT doc_id, generate_subscripts(terms, 1)::INT AS token_pos, label, unnest(terms) AS term
FROM (SELECT *, {sql.WHITESPACE_TOKENS} AS terms FROM train_docs)"""

SPACE_TOKENS = f"""
SELECT doc_id, generate_subscripts(terms, 1)::INT AS token_pos, label, unnest(terms) AS term
FROM (SELECT *, {sql.SPACE_TOKENS} AS terms FROM test_docs)"""

AUDIT_CORPUS_FILES = f"""
SELECT file_path, coalesce(path_problem, if(len(words) = 0, 'no_words', 'ok')) AS file_status,
    len(lines) AS n_lines, len(words) AS n_kept
FROM ({sql.FILE_LINES})"""

AUDIT_PACKED_RECORDS = f"""
WITH records AS (
    SELECT *, len(string_split(record_key, ':')) - 1 AS colons FROM ({sql.UNPACKED_RECORDS})
), checked AS (
    SELECT pack, record_key, [
        if(colons = 0, 'no_colon', NULL),
        if(colons > 1, 'extra_colon', NULL),
        if(colons > 0 AND label = '', 'empty_class', NULL),
        if(colons > 0 AND doc_name = '', 'empty_name', NULL),
        if(text = '', 'empty_value', NULL),
        if(NOT regexp_full_match(text, '([a-zA-Z]+ )*'), 'unclean_value', NULL),
        if(count(*) OVER (PARTITION BY pack, record_key) > 1, 'repeated_key', NULL),
        if(count(DISTINCT label) OVER (PARTITION BY pack, doc_name, colons > 0) > 1, 'shared_name',
            NULL)
    ] AS problems
    FROM records
)
SELECT pack, record_key, problem, count(*) AS n_records
FROM (SELECT pack, record_key, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL GROUP BY ALL"""

CORPUS_PROFILE = f"""
WITH texts AS (
    SELECT 'train' AS corpus, label, text FROM train_docs
    UNION ALL SELECT 'test', label, text FROM test_docs
)
SELECT corpus, label, count(*) AS n_docs, count(*) FILTER (len(terms) = 0) AS n_empty,
    sum(len(terms))::BIGINT AS n_tokens, len(list_distinct(flatten(list(terms)))) AS n_terms,
    list_sort(list(len(terms)))[(count(*) + 1) // 2] AS median_tokens, max(len(terms)) AS max_tokens
FROM (SELECT corpus, label, {sql.WHITESPACE_TOKENS} AS terms FROM texts) GROUP BY corpus, label"""

WRITE_CORPUS_SEQ = """
SELECT label || ':' || doc_id AS record_key, coalesce(text, '') AS record_value
FROM train_docs WHERE NOT contains(label, ':')"""

DOCUMENT_TERM_VECTORS = f"""
WITH numbered AS (
    SELECT term, row_number() OVER (ORDER BY encode(term)) - 1 AS term_id
    FROM (SELECT DISTINCT term FROM ({sql.counts()}))
)
SELECT doc_id,
    coalesce(list(term_id ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_ids,
    coalesce(list(tf ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_counts,
    coalesce(sum(tf) FILTER (term_id IS NULL), 0)::BIGINT AS n_unknown
FROM test_docs LEFT JOIN ({sql.term_frequencies(sql.TEST)}) USING (doc_id)
LEFT JOIN numbered USING (term)
GROUP BY doc_id"""

APPLY_CORPUS_CHANGES = f"SELECT doc_id, label, text FROM ({sql.CHANGED_CORPUS})"
