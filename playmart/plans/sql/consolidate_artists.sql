WITH names AS (
    SELECT artist_id, artist_name AS name FROM song_catalog WHERE artist_name <> '' GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
),
locations AS (
    SELECT artist_id, artist_location AS location FROM song_catalog WHERE artist_location <> ''
    GROUP BY artist_id, artist_location
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
),
positions AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog
    WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
        -- DuckDB may skip the range checks on the strength of Parquet statistics, which leave NaN out.
        AND isfinite(artist_latitude + artist_longitude)
    GROUP BY artist_id, artist_latitude, artist_longitude
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude) = 1
),
sizes AS (
    SELECT artist_id, count(*) AS n_records, count(DISTINCT nullif(artist_name, '')) AS n_names
    FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY ALL
)
SELECT artist_id, name, location, latitude, longitude, n_records, n_names
FROM sizes LEFT JOIN names USING (artist_id) LEFT JOIN locations USING (artist_id) LEFT JOIN positions USING (artist_id)
