-- follower_count with its suffixes spelt out as zeros, truncated to 32 bits.
[CASE WHEN regexp_full_match(spelt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
      THEN TRY_CAST(split_part(regexp_replace(spelt, '^([+-]?)\.', '\10.'), '.', 1) AS INTEGER) END
 FOR spelt IN [regexp_replace(
   replace(replace(replace(follower_count, 'k', '000'), 'M', '000000'), 'B', '000000000'),
   '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')]][1]
