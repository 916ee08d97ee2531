-- uses: period_plays
SELECT row_number() OVER (ORDER BY play_count DESC, track_name, artists)::INT AS position, *
FROM (
    SELECT track_name, coalesce(list_aggregate(artist_names, 'string_agg', ', '), '') AS artists,
           count(*) AS play_count
    FROM period_plays GROUP BY track_name, artist_names
)
QUALIFY position <= 10
