-- Every play and scrobble that may be the same listen.
-- uses: keyed_events
SELECT listener_id, p.listened_at AS played_at, s.source_key AS event_key,
       s.listened_at AS scrobbled_at, p.track_id
FROM keyed_events p JOIN keyed_events s USING (listener_id, track_key, artist_key)
WHERE p.source = 'play' AND s.source = 'scrobble'
  AND abs(epoch_us(p.listened_at) - epoch_us(s.listened_at)) <= 60000000
