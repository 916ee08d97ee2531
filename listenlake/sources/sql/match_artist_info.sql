WITH parsed AS (
    SELECT DISTINCT lookup_id, artist_id, artist_name, if(json_valid(body), body, NULL)::JSON AS document
    FROM artist_lookups
), checked AS (
    SELECT *,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN json_extract(document, '$.error')::VARCHAR IN ('6', '6.0') THEN 'not_found'
             WHEN json_exists(document, '$.error') THEN 'api_error'
             WHEN (coalesce(document ->> '$.artist.name', ''))${folded} != (artist_name)${folded} THEN 'mismatch'
             ELSE 'matched'
        END AS outcome,
        list_append(json_extract(document, '$.artist.tags.tag[*].name'),
                    json_extract(document, '$.artist.tags.tag.name')) AS names,
        list_distinct([(name ->> '$')${stripped} FOR name IN names IF json_type(name) = 'VARCHAR']) AS tags
    FROM parsed
)
SELECT lookup_id, artist_id, artist_name, outcome,
       if(json_type(document, '$.error') LIKE '%BIGINT', try_cast(document ->> '$.error' AS INT), NULL) AS error_code,
       CASE WHEN outcome = 'matched'
            THEN [pair[2] FOR pair IN list_sort([[(tag)${folded}, tag] FOR tag IN tags IF tag != ''])]
            WHEN outcome IN ('not_found', 'mismatch') THEN []
       END AS genres
FROM checked
