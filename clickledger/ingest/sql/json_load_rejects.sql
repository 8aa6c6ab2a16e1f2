-- The JSON lines that a load refuses.
-- uses: judged_lines
SELECT line_id, file_name, reason, payload FROM judged_lines WHERE reason IS NOT NULL
