-- First field of each time-first data line and its wall clock with the offset dropped.
SELECT file_name, line_no, string_split(line, ',')[1] AS time_text,
       try_cast(nullif(regexp_extract(string_split(line, ',')[1], '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:Z|[+-]\d{2}:?\d{2})?$', 1), '') AS TIMESTAMP) AS time
FROM intraday_lines
WHERE contains(file_name, 'landing/intraday/v2/') AND line_no <> 1 AND length(line) > 0
