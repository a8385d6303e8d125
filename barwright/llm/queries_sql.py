"""DuckDB reference implementations of the named queries that can be expressed in SQL."""

_WORDS_CTE = r"""
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS MATERIALIZED (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
)"""

QUALITY_VERDICTS = rf"""
WITH {_WORDS_CTE},
phrases AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT row_no, unnest(range(place, place + 3)) AS place
        FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
    ) GROUP BY row_no
),
lined AS (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines FROM numbered
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(list_sum([length(l) FOR l IN lines]) - list_sum([length(l) FOR l IN list_distinct(lines)]), 0)
            AS dup_line_chars,
        len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_letter_words,
        len([w FOR w IN words IF regexp_matches(w, '\p{{Lu}}') AND NOT regexp_matches(w, '\p{{Ll}}')]) AS n_upper_words,
        len([l FOR l IN lines IF regexp_matches(l, '^\s*([-*]\s+\S|[•‣▪◦])')]) AS n_bullet_lines,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) AS n_ellipsis_lines
    FROM lined LEFT JOIN repeated USING (row_no)
),
ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (100 * n_symbols > 10 * n_words)::INT
        + 8 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
        + 16 * (100 * n_letter_words < 80 * n_words)::INT
        + 32 * (100 * n_bullet_lines > 90 * n_lines)::INT
        + 64 * (100 * n_ellipsis_lines > 30 * n_lines)::INT
        + 128 * (100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * (word_chars + n_words))::INT
        + 256 * (100 * n_upper_words > 60 * n_words)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits & 3 <> 0 AS base_failed,
    failure_bits = 0 AS kept, failure_bits
FROM ledger
"""

WORDS_KEPT_AFTER_DEDUP = f"""
WITH {_WORDS_CTE},
passages AS (
    SELECT row_no, doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
            AS passage
    FROM placed QUALIFY place + 12 <= n_words
),
removed AS (
    SELECT DISTINCT row_no, unnest(range(place, place + 13)) AS place
    FROM (FROM passages QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id)
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (row_no, place) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM numbered LEFT JOIN kept USING (row_no)
"""

URL_VERDICTS = """
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM split LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""
