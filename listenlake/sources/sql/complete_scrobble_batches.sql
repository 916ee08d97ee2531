-- uses: scrobble_page_verdicts
WITH good AS (SELECT * FROM scrobble_page_verdicts WHERE reject_reason IS NULL),
finished AS (
    SELECT DISTINCT listener_id, batch_id, true AS complete
    FROM good final JOIN good earlier USING (listener_id, batch_id)
    WHERE final.total_pages <= final.page AND earlier.page BETWEEN 1 AND final.page
    GROUP BY listener_id, batch_id, final.page
    HAVING count(DISTINCT earlier.page) = final.page
)
SELECT listener_id, batch_id, count(complete) > 0 AS complete,
       count(DISTINCT page) FILTER (reject_reason IS NULL) AS good_pages,
       count(reject_reason) AS failed_documents,
       coalesce(sum(item_count) FILTER (reject_reason IS NULL), 0)::BIGINT AS extracted_count,
       max(newest_at) FILTER (reject_reason IS NULL) AS newest_at
FROM scrobble_page_verdicts LEFT JOIN finished USING (listener_id, batch_id)
GROUP BY listener_id, batch_id
