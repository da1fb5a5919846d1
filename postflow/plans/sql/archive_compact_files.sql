SELECT (uploaded_at AT TIME ZONE 'UTC')::DATE AS dt,
       count(*) AS n_files,
       count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (document IS NULL AND NOT is_blank) AS n_broken,
       count(document) AS n_stored,
       count(DISTINCT nullif(unique_id, '')) FILTER (id_type = 'string') AS n_distinct_pins
FROM (SELECT *, [e.json_type FOR e IN entries IF e.field = 'unique_id'][1] AS id_type
      FROM {{decoded_files}})
GROUP BY dt
