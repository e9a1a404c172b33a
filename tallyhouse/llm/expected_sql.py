"""Reference DuckDB queries for the corpus jobs' expected output, over views named after the tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH pages AS (
    SELECT row_number() OVER () AS page, source, text, count(*) OVER (PARTITION BY source) AS total
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)),
lines AS (
    SELECT page, source, total, line, number,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT page, source, total, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS number
          FROM pages WHERE text != '')),
judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS holders,
           content != '' AND holders >= 4 AND 100 * holders > total AS goes
    FROM lines),
cleaned AS (
    SELECT page, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS rest
    FROM judged GROUP BY page)
SELECT doc_id, d.source, coalesce(rest, d.text) AS text, coalesce(n_lines, 0)::INT AS n_lines,
       coalesce(n_dropped_lines, 0)::INT AS n_dropped_lines
FROM documents d
LEFT JOIN pages p ON p.source IS NOT DISTINCT FROM d.source AND p.text = d.text
LEFT JOIN cleaned USING (page)
"""

DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT doc_id, unnest(list_transform(range(1, greatest(len(w) - 2, 2)),
                     lambda n: concat_ws(' ', w[n], w[n + 1], w[n + 2], w[n + 3]))) AS shingle
          FROM split WHERE len(w) > 0)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""
