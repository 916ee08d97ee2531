-- uses: period_plays
SELECT hour_local, count(*) AS play_count FROM period_plays GROUP BY ALL ORDER BY ALL
