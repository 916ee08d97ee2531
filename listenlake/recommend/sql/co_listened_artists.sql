-- uses: plays, identified_credits
WITH totals AS (SELECT listener_id, count(*) AS total FROM plays GROUP BY ALL),
fans AS (
    SELECT listener_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS fan_count
    FROM identified_credits JOIN totals USING (listener_id)
    GROUP BY listener_id, artist_id, total HAVING count(*) * 50 >= total
)
SELECT a.artist_id,
       row_number() OVER (PARTITION BY a.artist_id ORDER BY count(*) DESC, b.artist_id)::INT AS position,
       b.artist_id AS other_artist_id, count(*) AS shared_fans,
       count(*) / sqrt(a.fan_count * b.fan_count) AS affinity
FROM fans a JOIN fans b ON a.listener_id = b.listener_id AND a.artist_id != b.artist_id
GROUP BY a.artist_id, b.artist_id, a.fan_count, b.fan_count HAVING count(*) >= 2
QUALIFY position <= 10
