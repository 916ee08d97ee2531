-- uses: identified_credits
WITH chart AS (
    SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist_id)::INT AS position,
           artist_id, count(*) AS play_count
    FROM (SELECT *, date_trunc('week', timezone('UTC', played_at))::DATE AS week_start FROM identified_credits)
    GROUP BY week_start, artist_id
    QUALIFY position <= 10
)
SELECT c.*, max(past.position) FILTER (past.week_start = c.week_start - 7) AS previous_position,
       count(*) AS weeks_on_chart
FROM chart c JOIN chart past ON past.artist_id = c.artist_id AND past.week_start <= c.week_start
GROUP BY ALL
