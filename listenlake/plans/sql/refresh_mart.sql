-- uses: plays
SELECT *, if(raw_ingested_at < TIMESTAMPTZ '2024-03-01 00:00:00Z',
             TIMESTAMPTZ '2024-03-01 00:00:00Z', TIMESTAMPTZ '2024-05-01 00:00:00Z') AS transformed_at
FROM plays
