-- Every non-empty data line of the uploads, with its file's first line and, if its quoting is
-- sound, its fields.
SELECT file_id, drop_date, feed, header, line_no,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''))
    END AS f
FROM (
    SELECT file_id, drop_date, feed, lines[1] AS header, unnest(lines) AS line,
        generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM landing_files))
WHERE line_no > 1 AND line <> ''
