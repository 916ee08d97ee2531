-- Each play response once, parsed where that is possible.
SELECT DISTINCT page_id, listener_id, fetched_at, if(json_valid(body), body, NULL)::JSON AS document
FROM play_pages
