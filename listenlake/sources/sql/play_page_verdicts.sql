-- Why each play response is rejected, if it is.
-- uses: play_documents, listed_play_items
SELECT d.page_id, d.listener_id, count(position)::INT AS item_count,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_exists(document, '$.error') THEN 'api_error'
            WHEN json_type(document, '$.items') != 'ARRAY'
              OR bool_or(position > 0 AND json_type(item) IS DISTINCT FROM 'OBJECT') THEN 'bad_items'
            WHEN count(played_at) < count(position) THEN 'bad_time'
            WHEN bool_or(json_type(item, '$.track') != 'OBJECT') THEN 'bad_track'
       END AS reject_reason
FROM play_documents d LEFT JOIN listed_play_items USING (page_id)
GROUP BY d.page_id, d.listener_id, document
