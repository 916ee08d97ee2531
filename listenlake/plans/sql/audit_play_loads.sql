-- uses: play_page_verdicts, new_play_items
SELECT page_id, listener_id, if(reject_reason IS NULL, 'succeeded', 'failed') AS status, reject_reason,
       if(reject_reason IS NULL, item_count, NULL) AS extracted_count,
       if(reject_reason IS NULL, (SELECT count(*) FROM new_play_items n WHERE n.page_id = v.page_id), NULL)::INT
           AS inserted_count
FROM play_page_verdicts v
