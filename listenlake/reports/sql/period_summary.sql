-- uses: period_plays
SELECT count(*) AS total_plays, count(DISTINCT track_id) AS unique_tracks,
       coalesce(list_unique(flatten(list(artist_names))), 0)::BIGINT AS unique_artists,
       min(played_at) AS first_play, max(played_at) AS last_play
FROM period_plays WHERE len(artist_names) > 0
