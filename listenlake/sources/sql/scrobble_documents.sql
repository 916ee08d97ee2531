-- Each scrobble page once, parsed where that is possible.
SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS document
FROM scrobble_pages
