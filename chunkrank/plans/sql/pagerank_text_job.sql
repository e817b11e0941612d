WITH parsed AS (
    SELECT file_name, line_no, line,
           regexp_full_match(line, '[ \t\r]*') AS blank,
           string_split_regex(regexp_replace(line, '^[ \t\r]+', ''), '[ \t\r]+') AS toks
    FROM link_lines
),
typed AS (
    SELECT file_name, line_no, line, blank,
           CASE WHEN regexp_full_match(coalesce(toks[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(toks[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(coalesce(toks[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(toks[2] AS BIGINT) END AS dst
    FROM parsed
),
edges AS MATERIALIZED (SELECT src, dst FROM typed WHERE NOT blank AND src IS NOT NULL AND dst IS NOT NULL),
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
),
i2 AS MATERIALIZED (
    SELECT vertices.id, coalesce(s.inc, 0.0) AS inc FROM vertices LEFT JOIN (
        SELECT links.dst, sum(r1.rank / deg.d) AS inc
        FROM links JOIN r1 ON links.src = r1.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON vertices.id = s.dst
),
m2 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i2),
r2 AS MATERIALIZED (
    SELECT id, 0.15 / n + 0.85 * ((SELECT mass FROM m2) / n + inc) AS rank FROM i2, n_v
),
i3 AS MATERIALIZED (
    SELECT vertices.id, coalesce(s.inc, 0.0) AS inc FROM vertices LEFT JOIN (
        SELECT links.dst, sum(r2.rank / deg.d) AS inc
        FROM links JOIN r2 ON links.src = r2.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON vertices.id = s.dst
),
m3 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i3),
r3 AS MATERIALIZED (
    SELECT id, 0.15 / n + 0.85 * ((SELECT mass FROM m3) / n + inc) AS rank FROM i3, n_v
),
i4 AS MATERIALIZED (
    SELECT vertices.id, coalesce(s.inc, 0.0) AS inc FROM vertices LEFT JOIN (
        SELECT links.dst, sum(r3.rank / deg.d) AS inc
        FROM links JOIN r3 ON links.src = r3.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON vertices.id = s.dst
),
m4 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i4),
r4 AS MATERIALIZED (
    SELECT id, 0.15 / n + 0.85 * ((SELECT mass FROM m4) / n + inc) AS rank FROM i4, n_v
),
i5 AS MATERIALIZED (
    SELECT vertices.id, coalesce(s.inc, 0.0) AS inc FROM vertices LEFT JOIN (
        SELECT links.dst, sum(r4.rank / deg.d) AS inc
        FROM links JOIN r4 ON links.src = r4.id JOIN deg ON links.src = deg.src
        GROUP BY links.dst) s ON vertices.id = s.dst
),
m5 AS MATERIALIZED (SELECT 1.0 - sum(inc) AS mass FROM i5),
r5 AS MATERIALIZED (
    SELECT id, 0.15 / n + 0.85 * ((SELECT mass FROM m5) / n + inc) AS rank FROM i5, n_v
)
SELECT id, rank FROM r5 WHERE rank > 1.0 / (SELECT n FROM n_v)
