SELECT unique_id,
       event_id,
       category,
       coalesce(contains(lower(title), 'ölmür'), false) AS in_title,
       coalesce(contains(lower(description), 'ölmür'), false) AS in_description,
       coalesce(contains(lower(tag_list), 'ölmür'), false) AS in_tags
FROM {{current_pins}}
WHERE in_title OR in_description OR in_tags
