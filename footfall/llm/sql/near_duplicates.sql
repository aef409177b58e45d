WITH RECURSIVE texts AS (${document_words}),
shingles AS (
    SELECT DISTINCT doc_id,
        translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, unnest([
            array_to_string(words[place:place + 4], ' ')
            FOR place IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
        FROM texts WHERE len(words) > 0
    )
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT source, target FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
