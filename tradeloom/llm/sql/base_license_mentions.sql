-- Every place at which one of the three base wordings stands, found by trying all places.
WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
places AS (
    SELECT
        doc_id,
        place,
        concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS three,
        lead(word, 3) OVER in_text AS fourth
    FROM (SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
mentions AS (
    SELECT
        doc_id,
        place,
        CASE
            WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
            WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
            WHEN three = 'cc by nc' THEN 'cc-by-nc'
        END AS label
    FROM places
    WHERE label IS NOT NULL
)
SELECT
    doc_id,
    n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, n_words
