"""DuckDB reference queries that the tests compare the corpus jobs against. Columns from trained models are omitted."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})"
_LOWER_WORDS = f"regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), {_WORD_PATTERN})"
_NORMALIZED_WORDS = (
    r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+')"
)


def _build_shingles_sql(table: str, id_column: str, words_expr: str, width: int) -> str:
    return f"""
        SELECT DISTINCT id, shingle FROM (
            SELECT id, place, n_words,
                   string_agg(word, ' ') OVER (
                       PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS shingle
            FROM (SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
                  FROM (SELECT {id_column} AS id, {words_expr} AS words FROM {table})))
        WHERE place <= greatest(n_words - {width - 1}, 1)"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS ({_build_shingles_sql("documents", "doc_id", _LOWER_WORDS, 4)}),
sizes AS (SELECT id, count(*) AS n FROM shingles GROUP BY id),
shared AS (
    SELECT a.id AS one, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.id = one JOIN sizes b ON b.id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes ON id = doc_id GROUP BY doc_id
"""

# An item with fewer than five words is a single shorter shingle, so documents are shingled at every width up to five.
_DOCUMENT_SHINGLES = " UNION ".join(
    _build_shingles_sql("documents", "doc_id", _NORMALIZED_WORDS, width)
    for width in range(1, 6)
)

BENCHMARK_LEAKS = f"""
WITH of_documents AS ({_DOCUMENT_SHINGLES}),
of_items AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n FROM ({_build_shingles_sql("benchmark", "item_id", _NORMALIZED_WORDS, 5)})),
found AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / n AS containment
    FROM of_documents d JOIN of_items i USING (shingle) GROUP BY d.id, i.id, n HAVING 100 * count(*) >= 80 * n)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id)::INT AS n_items,
       coalesce(max(found.containment), 0) AS containment,
       coalesce(list(struct_pack(item_id, found.containment) ORDER BY item_id) FILTER (item_id IS NOT NULL), [])
           AS matches
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

URL_RULE_VERDICTS = f"""
WITH rules(rule_verdict, rule_host, rule_path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, rule_verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

# Requires a crc32(text) UDF, since DuckDB has none built in. The end-of-text token is ' ', which cannot be a word.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 5e-1) / (n + 5e-1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
