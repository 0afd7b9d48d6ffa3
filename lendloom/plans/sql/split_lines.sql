SELECT
    file_id,
    line_no,
    CASE WHEN len(string_split(csv_text, '"')) % 2 = 1 THEN [
        if(field LIKE '"%",', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(csv_text || ',', '(?:[^",]|"[^"]*")*,')
    ] END AS fields
FROM (SELECT DISTINCT * FROM extract_lines)
