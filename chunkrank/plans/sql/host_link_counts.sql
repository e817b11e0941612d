WITH records AS (
    SELECT DISTINCT ON (link_id) link_id, src, dst FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
),
edges AS (
    SELECT records.src, a.host AS src_host, b.host AS dst_host FROM records
    JOIN web_nodes a ON records.src = a.node_id JOIN web_nodes b ON records.dst = b.node_id
    WHERE a.host IS NOT NULL AND b.host IS NOT NULL
)
SELECT src_host, dst_host, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS linking_pages
FROM edges GROUP BY src_host, dst_host
