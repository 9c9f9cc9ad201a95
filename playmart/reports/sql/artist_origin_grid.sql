WITH {{plays}}, {{star}},
cells AS (
    SELECT artist_id, (floor(artist_latitude / 5) * 5)::INTEGER AS cell_lat,
        (floor(artist_longitude / 5) * 5)::INTEGER AS cell_lon
    FROM records
    WHERE artist_id IS NOT NULL AND artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
        -- DuckDB may skip the range checks on the strength of Parquet statistics, which leave NaN out.
        AND isfinite(artist_latitude + artist_longitude)
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude) = 1
)
SELECT cell_lat, cell_lon, count(DISTINCT cells.artist_id) AS n_artists,
    count(DISTINCT songplays.artist_id) AS n_played_artists, count(song_id) AS n_plays
FROM cells LEFT JOIN songplays USING (artist_id) GROUP BY ALL
