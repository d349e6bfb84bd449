WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '[\x20\x09-\x0D]', '', 'g') AS unspaced,
           regexp_replace(lower(unspaced), '[0-9]+', '0', 'g') AS key
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
          FROM texts)
    WHERE unspaced <> ''
), judged AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, key)
        > least(19, greatest(3, 0.01 * count(DISTINCT content) OVER (PARTITION BY source)))
        AS removed
    FROM lines
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           2 * sum(length(unspaced)) FILTER (removed) > sum(length(unspaced)) AS is_depleted
    FROM judged GROUP BY doc_id
), repeated_phrases AS (
    SELECT doc_id, first_word
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS first_word,
                 unnest([array_to_string(words[n:n + 2], ' ')
                         FOR n IN range(1, len(words) - 1)]) AS phrase
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), by_phrase AS (
    SELECT doc_id, count(DISTINCT word_no) AS repeats
    FROM (SELECT doc_id, unnest(range(first_word, first_word + 3)) AS word_no FROM repeated_phrases)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND is_depleted IS NOT TRUE AS kept,
       coalesce(n_removed_lines, 0) AS n_removed_lines, is_depleted IS TRUE AS depleted
FROM texts LEFT JOIN by_line USING (doc_id) LEFT JOIN by_phrase USING (doc_id)
