WITH tokenised AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[n:n + 12], ' ')
                   FOR n IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM tokenised WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[n:n + width - 1], ' ')
                   FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM tokenised, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word_no
          FROM document_windows JOIN item_windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM tokenised LEFT JOIN hits ON hits.doc_id = id WHERE NOT is_item
