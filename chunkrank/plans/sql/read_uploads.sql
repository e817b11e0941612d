WITH uploads AS (SELECT DISTINCT ON (upload_id) * FROM file_uploads),
checked AS (
    SELECT *, CASE
        WHEN content IS NULL THEN 'null_content'
        WHEN m IS NULL OR m <= 0 OR m % 2 <> 0 THEN 'bad_m'
        WHEN q IS NULL OR q < 2 OR q > 1073741824 OR (q & (q - 1)) <> 0 THEN 'bad_q'
        WHEN max_chunk IS NULL OR max_chunk < m THEN 'bad_max'
    END AS reason
    FROM uploads
),
valid AS (SELECT * FROM checked WHERE reason IS NULL)
SELECT upload_id, path, octet_length(content)::BIGINT AS size, md5(content) AS content_md5 FROM uploads
