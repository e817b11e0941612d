WITH records AS MATERIALIZED (
    SELECT DISTINCT ON (link_id) link_id, src, dst
    FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
),
edges AS MATERIALIZED (SELECT src, dst FROM records)
SELECT link_id, src, dst FROM records WHERE src <> dst
