-- Every header (line_id null) and non-blank line, cut into cells as written and as trimmed texts.
SELECT file_id, line_id, line_text,
       [CASE WHEN starts_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END
        FOR c IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells,
       [regexp_replace(c, '^[\s\v\x85\xa0]+|[\s\v\x85\xa0]+$', '', 'g') FOR c IN cells] AS texts
FROM (
    SELECT file_id, NULL AS line_id, header_line AS line_text
    FROM release_files WHERE header_line IS NOT NULL
    UNION ALL
    SELECT file_id, line_id, line_text
    FROM csv_lines WHERE regexp_matches(line_text, '[^\s\v\x85\xa0]')
)
