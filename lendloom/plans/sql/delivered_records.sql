-- uses: split_lines
SELECT record.*, head.fields AS names
FROM split_lines AS record JOIN split_lines AS head USING (file_id)
WHERE record.line_no > 1 AND head.line_no = 1
