-- uses: listed_play_items, play_page_verdicts
SELECT * FROM listed_play_items
WHERE page_id IN (SELECT page_id FROM play_page_verdicts WHERE reject_reason IS NULL)
