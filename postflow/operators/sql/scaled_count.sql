-- The true number in follower_count, computed in millionths so that it is exact.
[TRY_CAST(
   TRY_CAST(nullif(part.whole, '') || rpad(part.fraction, 6, '0') AS HUGEINT)
   * CASE lower(part.suffix) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'b' THEN 1000000000
                             ELSE 1 END
   // 1000000 AS BIGINT)
 FOR part IN [regexp_extract(
   follower_count, '^ *([0-9]{1,19})(?:\.([0-9]{1,6}))?([kKmMbB]?) *$',
   ['whole', 'fraction', 'suffix'])]][1]
