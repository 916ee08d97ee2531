-- Why each scrobble page is rejected, if it is, and what it says about its batch.
-- uses: scrobble_documents, listed_scrobble_items
SELECT d.page_id, d.listener_id, d.batch_id, d.page,
       count(position) AS item_count, max(scrobbled_at) AS newest_at,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_exists(document, '$.error') THEN 'api_error'
            WHEN bool_or(position > 0 AND json_type(item) IS DISTINCT FROM 'OBJECT') THEN 'bad_items'
            WHEN count(scrobbled_at) < count(uts) THEN 'bad_time'
       END AS reject_reason,
       if(json_exists(document, '$.recenttracks."@attr".totalPages'),
          try_cast(regexp_extract(document ->> '$.recenttracks."@attr".totalPages', '^-?\d+$') AS BIGINT),
          1) AS total_pages
FROM scrobble_documents d LEFT JOIN listed_scrobble_items USING (page_id)
GROUP BY d.page_id, d.listener_id, d.batch_id, d.page, document
