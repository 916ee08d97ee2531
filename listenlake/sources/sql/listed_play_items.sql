-- Every item of every play response, with its time if that is valid.
-- uses: play_documents
SELECT *, if(
    regexp_full_match(item ->> '$.played_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
    try_cast(item ->> '$.played_at' AS TIMESTAMPTZ), NULL) AS played_at
FROM (
    SELECT page_id, listener_id, fetched_at, unnest(items) AS item,
           generate_subscripts(items, 1)::INT AS position
    FROM (SELECT *, json_extract(document, '$.items[*]') AS items FROM play_documents)
)
