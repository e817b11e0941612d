WITH records AS MATERIALIZED (
    SELECT DISTINCT ON (link_id) link_id, src, dst
    FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
),
edges AS MATERIALIZED (SELECT src, dst FROM records),
vertices AS MATERIALIZED (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
n_v AS MATERIALIZED (SELECT count(*)::DOUBLE AS n FROM vertices),
links AS MATERIALIZED (SELECT src, dst FROM edges WHERE src <> dst),
deg AS MATERIALIZED (SELECT src, count(*)::DOUBLE AS d FROM links GROUP BY src),
r0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM n_v) AS rank FROM vertices),
i1 AS MATERIALIZED (
    SELECT vertices.id, coalesce(s.inc, 0.0) AS inc FROM vertices LEFT JOIN (
        SELECT links.dst, sum(r0.rank / deg.d) AS inc
        FROM links JOIN r0 ON links.src = r0.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON vertices.id = s.dst
),
m1 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i1),
r1 AS MATERIALIZED (
    SELECT id, 0.15 / n + 0.85 * ((SELECT mass FROM m1) / n + inc) AS rank FROM i1, n_v
)
SELECT id, rank FROM r1
