"""DuckDB reference queries over the input tables, giving expected results for the corpus queries expressible in SQL."""

TOP_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT
        query.vec_id AS query_id, other.vec_id,
        CAST(list_dot_product(query.weights, other.weights) AS BIGINT) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT
    query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""

LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
),
boilerplate AS (
    SELECT bare, min(doc_id) AS first_doc_id
    FROM (SELECT bare, source, min(doc_id) AS doc_id FROM lines WHERE bare != '' GROUP BY bare, source)
    GROUP BY bare
    HAVING count(*) >= 10
),
cleared AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(doc_id = first_doc_id, true)), '') AS text,
        count(*) FILTER (doc_id != first_doc_id) AS n_removed
    FROM lines LEFT JOIN boilerplate USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, source, cleared.text, CAST(coalesce(n_removed, 0) AS INTEGER) AS n_removed
FROM documents LEFT JOIN cleared USING (doc_id)
"""
