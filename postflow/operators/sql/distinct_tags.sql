-- The different tags in tag_list, trimmed and in lower case.
list_distinct([trim(item, ' ') FOR item IN string_split(lower(tag_list), ',')
               IF trim(item, ' ') != ''])
