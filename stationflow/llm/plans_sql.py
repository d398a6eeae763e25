"""DuckDB SQL reference implementations of ``llm.plans`` that compare values directly instead of by hash."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

NEAR_DEDUP = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n + 1:n + 4], ' ') FOR n IN range(greatest(len(words) - 3, 1))])
           AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY 1, 2)
    JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)),
reached AS (SELECT doc_id, doc_id AS a FROM documents UNION SELECT doc_id, b FROM reached JOIN links USING (a))
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(a) AS component_id, doc_id = min(a) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

# The columns of ``quality_rules`` that do not depend on the labels.
QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
           unnest([array_to_string(words[n + 1:n + 8], ' ') FOR n IN range(len(words) - 7)]) AS phrase
    FROM texts),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""
