-- Every item of every scrobble page.
-- uses: scrobble_documents
SELECT *, nullif(item ->> '$.date.uts', '') AS uts,
       if(regexp_full_match(uts, '\d{1,10}'), to_timestamp(uts::BIGINT), NULL) AS scrobbled_at
FROM (
    SELECT * EXCLUDE (document, items), unnest(items) AS item,
           generate_subscripts(items, 1)::INT AS position
    FROM (
        SELECT *, if(json_type(document, '$.recenttracks.track') != 'ARRAY',
                     [json_extract(document, '$.recenttracks.track')],
                     json_extract(document, '$.recenttracks.track[*]')) AS items
        FROM scrobble_documents
    )
)
