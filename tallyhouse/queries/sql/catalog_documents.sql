-- The catalog uploads that are one JSON array of objects, as a list of those objects.
SELECT file_id, entries FROM (
    SELECT file_id, json_type(document) AS kind, json_extract(document, '$[*]') AS entries
    FROM (
        SELECT file_id, try_cast(regexp_replace(content, '^\x{FEFF}', '') AS JSON) AS document
        FROM landing_files WHERE feed = 'products'))
WHERE kind = 'ARRAY' AND list_filter(entries, lambda entry: json_type(entry) <> 'OBJECT') = []
