WITH base AS (
    SELECT * FROM (
        SELECT song_id, title, artist_id, TRY_CAST(trunc(year) AS INTEGER) AS year, duration
        FROM song_catalog WHERE song_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST, artist_id DESC NULLS LAST
    ) = 1
),
latest AS (
    SELECT song_id, title, artist_id, TRY_CAST(trunc(year) AS INTEGER) AS year, duration
    FROM song_updates WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered_at DESC, file_path DESC) = 1
),
changed AS (FROM latest EXCEPT FROM base)
SELECT *, if(song_id IN (SELECT song_id FROM base), 'updated', 'inserted') AS action FROM changed
UNION ALL SELECT *, 'unchanged' FROM base ANTI JOIN changed USING (song_id)
