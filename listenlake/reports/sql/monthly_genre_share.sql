-- uses: plays, play_genres
WITH months AS (
    SELECT date_trunc('month', timezone('UTC', played_at))::DATE AS month_start, count(*) AS total
    FROM plays GROUP BY ALL
), counts AS (
    SELECT date_trunc('month', timezone('UTC', played_at))::DATE AS month_start, genre, count(*) AS play_count
    FROM play_genres GROUP BY ALL
), shares AS (SELECT counts.*, play_count / total AS share FROM counts JOIN months USING (month_start))
SELECT s.*, if(m.total IS NULL, NULL, coalesce(earlier.share, 0)) AS previous_share
FROM shares s
LEFT JOIN months m ON m.month_start = s.month_start - INTERVAL 1 MONTH
LEFT JOIN shares earlier ON earlier.month_start = m.month_start AND earlier.genre = s.genre
