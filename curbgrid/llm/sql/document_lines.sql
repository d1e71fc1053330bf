SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS number
FROM (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
