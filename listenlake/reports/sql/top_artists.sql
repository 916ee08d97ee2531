-- uses: period_plays
SELECT row_number() OVER (ORDER BY count(*) DESC, artist_name)::INT AS position, artist_name,
       count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks
FROM (SELECT track_id, unnest(artist_names) AS artist_name FROM period_plays)
GROUP BY artist_name
QUALIFY position <= 10
