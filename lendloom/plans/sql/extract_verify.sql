WITH contents AS (
    SELECT file_id, count(*) AS n, string_agg(csv_text || chr(10), '' ORDER BY line_no) AS content
    FROM (SELECT DISTINCT * FROM extract_lines)
    GROUP BY file_id
)
SELECT
    file_id,
    coalesce(n, 0) AS n_lines,
    coalesce(strlen(content), 0) AS actual_bytes,
    sha256(content) AS actual_sha256,
    CASE
        WHEN content IS NULL THEN 'absent'
        WHEN size_bytes IS NULL THEN 'unlisted'
        WHEN actual_bytes <> size_bytes THEN 'size_mismatch'
        WHEN actual_sha256 <> lower(sha256) THEN 'checksum_mismatch'
        ELSE 'ok'
    END AS status
FROM contents FULL JOIN extract_manifest USING (file_id)
