WITH records AS MATERIALIZED (
    SELECT DISTINCT ON (link_id) link_id, src, dst
    FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
),
edges AS MATERIALIZED (SELECT src, dst FROM records),
links AS (SELECT src, dst FROM edges WHERE src <> dst),
pairs AS (SELECT src, dst, count(*)::BIGINT AS multiplicity FROM links GROUP BY src, dst),
deg AS (SELECT src, count(*) AS d FROM links GROUP BY src)
SELECT pairs.src, pairs.dst, pairs.multiplicity, pairs.multiplicity / deg.d AS share
FROM pairs JOIN deg ON pairs.src = deg.src
