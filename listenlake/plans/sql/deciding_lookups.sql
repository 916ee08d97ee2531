-- The usable lookup that decides each artist's tags.
-- uses: usable_lookups
SELECT * FROM usable_lookups
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_name DESC, fetched_at DESC, lookup_id DESC) = 1
