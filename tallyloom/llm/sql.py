"""DuckDB reference queries over the ``documents`` table, for the corpus job outputs that have an exact definition.

DuckDB has no CRC-32, so the holdout split is supplied as a ``folds`` table with ``doc_id`` and ``held_out`` columns.
"""

EXACT_DUPLICATES = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents
), split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM placed
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM phrases
    WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

UNIGRAM_SCORES = r"""
WITH split AS (
    SELECT doc_id, held_out, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, '')) AS token FROM split
), vocabulary AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT coalesce(sum(uses), 0)::BIGINT FROM vocabulary) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (SELECT coalesce(sum(uses + 1), 0) + 1 FROM vocabulary))) AS base_score
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY doc_id, held_out
"""
