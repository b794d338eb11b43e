"""DuckDB reference SQL for cross-checking the results of the predefined corpus queries."""

_WORDS_SQL = r"""regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM lowered
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3], words[n + 4])
    )) AS shingles
    FROM worded
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

# The columns of ``quality_verdicts`` that do not depend on the rules table.
QUALITY_COUNTS = rf"""
WITH split AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word_place FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
