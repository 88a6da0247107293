WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT own.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles own JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT own.doc_id, partner, common = own.n_shingles AND common = other.n_shingles AS is_equal
    FROM intersections JOIN sizes own USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * common >= 75 * (own.n_shingles + other.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, n_shingles,
       (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(partner) FROM links WHERE links.doc_id = sizes.doc_id AND is_equal), doc_id) AS copy_of
FROM sizes
