WITH records AS MATERIALIZED (
    SELECT DISTINCT ON (link_id) link_id, src, dst
    FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
),
edges AS MATERIALIZED (SELECT src, dst FROM records),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
outs AS (SELECT DISTINCT src FROM edges WHERE src <> dst),
loops AS (SELECT DISTINCT src FROM edges WHERE src = dst)
SELECT v.id, loops.src IS NOT NULL AS has_self_loop
FROM vertices v LEFT JOIN loops ON v.id = loops.src
WHERE v.id NOT IN (SELECT src FROM outs)
