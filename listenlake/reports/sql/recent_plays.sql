-- uses: period_plays, play_genre_labels
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC)::INT AS position,
       played_at_local,
       -- Russian weekdays from Monday, and months in the genitive case.
       format('{}, {} {} {} г., {}',
           ['понедельник', 'вторник', 'среда', 'четверг', 'пятница', 'суббота',
            'воскресенье'][isodow(played_at_local)],
           day(played_at_local),
           ['января', 'февраля', 'марта', 'апреля', 'мая', 'июня', 'июля', 'августа', 'сентября',
            'октября', 'ноября', 'декабря'][month(played_at_local)],
           year(played_at_local), strftime(played_at_local, '%H:%M')) AS played_label,
       track_name, coalesce(list_aggregate(artist_names, 'string_agg', ', '), '') AS artists, album_name, genres
FROM period_plays JOIN play_genre_labels USING (listener_id, played_at)
QUALIFY position <= 20
