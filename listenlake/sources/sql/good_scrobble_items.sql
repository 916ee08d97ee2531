-- uses: listed_scrobble_items, scrobble_page_verdicts
SELECT * FROM listed_scrobble_items
WHERE page_id IN (SELECT page_id FROM scrobble_page_verdicts WHERE reject_reason IS NULL)
