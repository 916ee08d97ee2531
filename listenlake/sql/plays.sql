-- Raw plays that name their track, flattened.
SELECT listener_id, played_at, track_id, track.name AS track_name,
       coalesce([credit.id FOR credit IN track.artists], []) AS artist_ids,
       coalesce([credit.name FOR credit IN track.artists], []) AS artist_names,
       track.album.id AS album_id, track.album.name AS album_name,
       track.album.release_date AS album_release_date, track.duration_ms, track.explicit,
       track.popularity, track.url AS track_url, ingested_at AS raw_ingested_at
FROM raw_plays
WHERE track.name IS NOT NULL
