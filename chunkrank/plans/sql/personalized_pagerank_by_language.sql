WITH records AS MATERIALIZED (
    SELECT DISTINCT ON (link_id) link_id, src, dst
    FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
),
edges AS MATERIALIZED (SELECT src, dst FROM records),
vertices AS MATERIALIZED (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
seeds AS MATERIALIZED (SELECT DISTINCT vertices.id FROM vertices JOIN web_nodes ON vertices.id = web_nodes.node_id WHERE web_nodes.lang = 'de'),
n_s AS MATERIALIZED (SELECT count(*)::DOUBLE AS s FROM seeds),
links AS MATERIALIZED (SELECT src, dst FROM edges WHERE src <> dst),
deg AS MATERIALIZED (SELECT src, count(*)::DOUBLE AS d FROM links GROUP BY src),
r0 AS MATERIALIZED (SELECT vertices.id, CASE WHEN seeds.id IS NOT NULL THEN 1.0 / (SELECT s FROM n_s) ELSE 0.0 END AS rank, seeds.id IS NOT NULL AS is_seed FROM vertices LEFT JOIN seeds ON vertices.id = seeds.id),
i1 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r0.rank / deg.d) AS inc
        FROM links JOIN r0 ON links.src = r0.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m1 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i1),
r1 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m1)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i1
),
i2 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r1.rank / deg.d) AS inc
        FROM links JOIN r1 ON links.src = r1.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m2 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i2),
r2 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m2)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i2
),
i3 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r2.rank / deg.d) AS inc
        FROM links JOIN r2 ON links.src = r2.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m3 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i3),
r3 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m3)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i3
),
i4 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r3.rank / deg.d) AS inc
        FROM links JOIN r3 ON links.src = r3.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m4 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i4),
r4 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m4)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i4
),
i5 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r4.rank / deg.d) AS inc
        FROM links JOIN r4 ON links.src = r4.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m5 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i5),
r5 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m5)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i5
),
i6 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r5.rank / deg.d) AS inc
        FROM links JOIN r5 ON links.src = r5.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m6 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i6),
r6 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m6)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i6
),
i7 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r6.rank / deg.d) AS inc
        FROM links JOIN r6 ON links.src = r6.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m7 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i7),
r7 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m7)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i7
),
i8 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r7.rank / deg.d) AS inc
        FROM links JOIN r7 ON links.src = r7.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m8 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i8),
r8 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m8)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i8
),
i9 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r8.rank / deg.d) AS inc
        FROM links JOIN r8 ON links.src = r8.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m9 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i9),
r9 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m9)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i9
),
i10 AS MATERIALIZED (
    SELECT r0.id, r0.is_seed, coalesce(s.inc, 0.0) AS inc FROM r0 LEFT JOIN (
        SELECT links.dst, sum(r9.rank / deg.d) AS inc
        FROM links JOIN r9 ON links.src = r9.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON r0.id = s.dst
),
m10 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i10),
r10 AS MATERIALIZED (
    SELECT id, inc * 0.85 + CASE WHEN is_seed THEN (0.15 + 0.85 * (SELECT mass FROM m10)) / (SELECT s FROM n_s) ELSE 0.0 END AS rank FROM i10
)
SELECT id, rank FROM r10 WHERE rank > 0
