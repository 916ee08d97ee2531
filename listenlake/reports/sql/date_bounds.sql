-- uses: plays
SELECT min(day) AS first_play_date, max(day) AS last_play_date
FROM (SELECT timezone('Asia/Novosibirsk', played_at)::DATE AS day FROM plays)
