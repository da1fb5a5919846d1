WITH last_values AS (
  SELECT file_name, unnest(entry)
  FROM {{decoded_files}}, unnest(entries) WITH ORDINALITY AS listed(entry, place)
  QUALIFY row_number() OVER (PARTITION BY file_name, entry.field ORDER BY place) = 1
), fields AS (
  SELECT field,
         list_sort(list_distinct(list(nullif(json_type, 'null')))) AS kinds,
         bool_and(TRY_CAST(text AS BIGINT) IS NOT NULL) FILTER (json_type = 'integer') AS fits,
         count(text) AS n_values
  FROM last_values
  GROUP BY field
)
SELECT field,
       CASE WHEN kinds = ['integer'] THEN if(fits, 'bigint', 'decimal')
            WHEN kinds IN (['number'], ['integer', 'number']) THEN 'double'
            WHEN kinds IN (['boolean'], ['array']) THEN kinds[1]
            WHEN kinds = ['object'] THEN 'struct'
            ELSE 'string' END AS data_type,
       n_values
FROM fields
