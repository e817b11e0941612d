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
)
SELECT file_name, line_no, line FROM typed WHERE NOT blank AND (src IS NULL OR dst IS NULL)
