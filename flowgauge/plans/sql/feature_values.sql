-- One row for each feature of each distinct, sound stored row.
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, tstamp,
        if(contains(keyip, '202.113.') OR contains(keyip, '59.67.'), 'inner', 'outer') AS scope,
        COLUMNS(* EXCLUDE (filename, keyip, tstamp))::DOUBLE
    FROM (SELECT DISTINCT * FROM stored_features)
)
FROM numbered UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, tstamp, scope))))
QUALIFY bool_and(value >= 0 AND isfinite(value)) OVER (PARTITION BY row_id)
