-- uses: plays
SELECT listener_id, timezone_name, if(trim(timezone_name, ' ') != '', 'unknown', 'unset') AS problem,
       count(played_at) AS play_count
FROM listeners FULL JOIN plays USING (listener_id)
WHERE coalesce(timezone_name, '') NOT IN (SELECT name FROM pg_timezone_names())
GROUP BY ALL
