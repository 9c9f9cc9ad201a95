WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id::VARCHAR AS id, text FROM documents
          UNION ALL SELECT true, item_id::VARCHAR, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT text_no, is_item, id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY text_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM (SELECT text_no, is_item, id, len(words) AS n, unnest(range(len(words))) AS place, unnest(words) AS word
          FROM texts), widths
    WHERE NOT is_item OR width = least(n, 10)
    QUALIFY place + width <= n
), hits AS MATERIALIZED (
    SELECT d.text_no, d.place, d.width, i.id AS item_id, i.text_no AS item_no, d.place - i.place AS shift,
        d.place - row_number() OVER (PARTITION BY d.text_no, i.text_no, d.place - i.place ORDER BY d.place) AS run
    FROM windows d JOIN windows i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), covered AS (
    SELECT text_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT text_no, item_id, unnest(range(place, place + width)) AS word FROM hits)
    GROUP BY text_no
), longest AS (
    SELECT text_no, max(length) AS length, first(start ORDER BY length DESC, start) AS start
    FROM (SELECT text_no, min(place) AS start, count(*) + width - 1 AS length
          FROM hits GROUP BY text_no, item_no, width, shift, run)
    GROUP BY text_no
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, covered.n_hit IS NOT NULL AS contaminated,
    coalesce(length, 0) AS longest_match, start AS longest_match_start
FROM texts LEFT JOIN covered USING (text_no) LEFT JOIN longest USING (text_no)
WHERE NOT is_item
