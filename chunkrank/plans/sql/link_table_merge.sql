SELECT DISTINCT ON (link_id) link_id, src, dst, weight, seen_at FROM web_links
