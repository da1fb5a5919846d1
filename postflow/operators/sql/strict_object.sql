-- The text in raw_text if it is one standard JSON object, else NULL. DuckDB alone would also take
-- trailing commas, NaN and Infinity.
CASE WHEN json_valid(raw_text)
      AND regexp_matches(raw_text, '^\s*\{')
      AND NOT regexp_matches(
            regexp_replace(raw_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
     THEN raw_text END
