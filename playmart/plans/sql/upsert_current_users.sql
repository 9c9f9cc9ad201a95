WITH {{plays}}
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM plays WHERE ts IS NOT NULL AND userid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid
    ORDER BY ts DESC, level DESC NULLS LAST, lastname DESC NULLS LAST, firstname DESC NULLS LAST, gender DESC NULLS LAST
) = 1
