-- uses: document_lines
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_transform(range(1, len(words) - 1), lambda n: array_to_string(words[n:n + 2], ' '))) AS run
    FROM worded
), repeated_places AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM repeated_places GROUP BY doc_id
), lines AS (
    SELECT *, lower(regexp_replace(
        trim(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), ' '), '[0-9]+', '0', 'g')) AS normalised
    FROM document_lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), marked AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised)
        > least(greatest(count(DISTINCT doc_id) OVER (PARTITION BY source) * 5 / 100, 4), 100) AS goes
    FROM lines
), by_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (goes) AS gone,
        sum(length(line)) FILTER (goes) AS removed
    FROM marked GROUP BY doc_id
), judged AS (
    SELECT *, len(words) < 50 OR 100 * coalesce(repeated, 0) > 50 * len(words) AS base_failed
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN by_document USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, base_failed,
    NOT base_failed AND 2 * coalesce(removed, 0) <= length(body) AS kept,
    coalesce(gone, 0) AS n_dropped, coalesce(removed, 0)::BIGINT AS removed_chars
FROM judged
