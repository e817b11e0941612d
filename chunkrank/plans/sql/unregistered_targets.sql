WITH records AS (
    SELECT DISTINCT ON (link_id) link_id, src, dst, seen_at FROM web_links WHERE dst IS NOT NULL
)
SELECT dst AS id, count(*)::BIGINT AS in_links, count(DISTINCT src)::BIGINT AS linking_pages, min(seen_at) AS first_seen
FROM records WHERE dst NOT IN (SELECT node_id FROM web_nodes)
GROUP BY dst
