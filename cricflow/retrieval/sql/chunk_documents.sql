SELECT doc_id, (start // 450)::INT AS chunk_index, start::INT AS start_offset,
       substring(text, start + 1, 500) AS chunk_text
FROM (SELECT doc_id, text, unnest(range(0, length(text), 450)) AS start FROM documents)
WHERE start = 0 OR start + 50 < length(text)
