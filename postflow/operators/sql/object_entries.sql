-- The top-level entries of the object in document, the last one first.
list_reverse(list_transform(
  list_zip(json_keys(document), json_type(document, '$.*'), json_extract_string(document, '$.*')),
  lambda entry: {
    'field': entry[1],
    'json_type': CASE WHEN entry[2] = 'VARCHAR' THEN 'string'
                      WHEN regexp_full_match(entry[3], '-?[0-9]+') THEN 'integer'
                      WHEN entry[2] = 'DOUBLE' THEN 'number'
                      ELSE lower(entry[2]) END,
    'text': entry[3]}))
