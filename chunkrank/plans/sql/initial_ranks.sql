WITH records AS MATERIALIZED (
    SELECT DISTINCT ON (link_id) link_id, src, dst
    FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
),
edges AS MATERIALIZED (SELECT src, dst FROM records),
vertices AS MATERIALIZED (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
n_v AS MATERIALIZED (SELECT count(*)::DOUBLE AS n FROM vertices),
links AS MATERIALIZED (SELECT src, dst FROM edges WHERE src <> dst),
deg AS MATERIALIZED (SELECT src, count(*)::DOUBLE AS d FROM links GROUP BY src),
r0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM n_v) AS rank FROM vertices)
SELECT id, rank FROM r0
