-- uses: listen_again, unheard_albums, recommend_artists_by_tags, recommend_albums_by_tags
-- The recommendation pages without the wording of their explanations.
WITH mentions AS (
    SELECT 'track' AS kind, track_id AS item_id, track.name AS name, played_at FROM raw_plays
    UNION ALL SELECT 'album', track.album.id, track.album.name, played_at FROM raw_plays
    UNION ALL SELECT 'artist', credit.id, credit.name, played_at
    FROM (SELECT unnest(track.artists) AS credit, played_at FROM raw_plays)
    UNION ALL SELECT 'artist', artist_id, artist_name, NULL FROM artists),
named AS (
    SELECT kind, item_id, first(name ORDER BY played_at DESC NULLS LAST, name) AS name
    FROM mentions WHERE name IS NOT NULL GROUP BY ALL),
shelves AS (
    SELECT listener_id, 'listen_again' AS shelf, kind, position, item_id,
           days_since::VARCHAR AS reason, NULL::VARCHAR AS because_id FROM listen_again
    UNION ALL SELECT listener_id, 'unheard_albums', 'album', position, album_id, NULL, artist_id
    FROM unheard_albums
    UNION ALL SELECT listener_id, 'recommend_artists_by_tags', 'artist', position, artist_id,
           NULL, because_artist_id FROM recommend_artists_by_tags
    UNION ALL SELECT listener_id, 'recommend_albums_by_tags', 'album', position, album_id,
           genre, NULL FROM recommend_albums_by_tags)
SELECT listener_id, shelf, s.kind, position, s.item_id, item.name AS item_name,
       coalesce(reason, because.name) AS reason
FROM shelves s
LEFT JOIN named item ON item.kind = s.kind AND item.item_id = s.item_id
LEFT JOIN named because ON because.kind = 'artist' AND because.item_id = because_id
