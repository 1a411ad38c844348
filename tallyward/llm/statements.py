"""Independent reference implementations in DuckDB SQL, used by the tests to validate the corpus queries."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, page, size, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (
        SELECT doc_id, source, md5(text) AS page, length(text) AS size, string_split(text, chr(10)) AS parts
        FROM documents
    )
), keyed AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS content FROM lines
), carriers AS (
    SELECT DISTINCT content, page, size FROM keyed
    WHERE content <> '' AND source IS NOT NULL
    QUALIFY count(DISTINCT source) OVER (PARTITION BY content) >= 5
), modelled AS (
    SELECT content, page, first_value(page) OVER (PARTITION BY content ORDER BY distance, page) AS model
    FROM (SELECT *, abs(size - median(size) OVER (PARTITION BY content)) AS distance FROM carriers)
), worded AS (
    SELECT md5(text) AS page, length(text) AS size, regexp_extract_all(text, '[^ \x09-\x0D]+') AS words
    FROM (SELECT DISTINCT text FROM documents WHERE md5(text) IN (SELECT page FROM carriers))
), shingled AS (
    SELECT page, size, list(DISTINCT shingle) AS shingles
    FROM (
        SELECT page, size, string_agg(word, ' ') OVER run AS shingle
        FROM (SELECT page, size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
        WINDOW run AS (PARTITION BY page ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 1 OR count(*) OVER run = 5
    )
    GROUP BY page, size
), common AS (
    SELECT content
    FROM modelled JOIN shingled AS own USING (page) JOIN shingled AS other ON other.page = model
    WHERE own.page = model
        OR 2 * least(own.size, other.size) <= greatest(own.size, other.size)
        OR 2 * len(list_intersect(own.shingles, other.shingles)) <= greatest(len(own.shingles), len(other.shingles))
    GROUP BY content
    HAVING count(*) >= 5
), judged AS (
    SELECT *, content IN (SELECT content FROM common) AS removed FROM keyed
), rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT removed), '') AS text,
        count(*) AS n_lines,
        count(*) FILTER (removed) AS n_removed
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        CAST(list_inner_product(asked.components, other.components) AS BIGINT) AS score
    FROM vectors AS asked JOIN vectors AS other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

# Water-filling: ordering sources by size / weight gives one candidate level per prefix. The maximum is the true level.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
