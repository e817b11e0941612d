WITH records AS MATERIALIZED (
    SELECT DISTINCT ON (link_id) link_id, src, dst
    FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
),
edges AS MATERIALIZED (SELECT src, dst FROM records),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
links AS (SELECT src, dst FROM edges WHERE src <> dst),
outd AS (SELECT src AS id, count(*) AS d FROM links GROUP BY src),
ind AS (SELECT dst AS id, count(*) AS d FROM links GROUP BY dst)
SELECT 'out' AS kind, coalesce(outd.d, 0)::BIGINT AS degree, count(*)::BIGINT AS n_vertices
FROM vertices LEFT JOIN outd USING (id) GROUP BY 1, 2
UNION ALL
SELECT 'in' AS kind, coalesce(ind.d, 0)::BIGINT AS degree, count(*)::BIGINT AS n_vertices
FROM vertices LEFT JOIN ind USING (id) GROUP BY 1, 2
