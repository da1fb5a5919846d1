SELECT replace(save_location, 'Local save in ', '') AS folder,
       count(*) AS n_rows,
       count(*) FILTER (downloaded = 1 AND has_source) AS n_saved,
       count(*) FILTER (downloaded = 0 AND has_source) AS n_failed,
       count(*) FILTER (downloaded = 0 AND NOT has_source) AS n_no_source,
       count(*) FILTER (downloaded = 1 AND NOT has_source) AS n_contradictory,
       n_rows - n_saved - n_failed - n_no_source - n_contradictory AS n_bad_flag
FROM (SELECT *, coalesce(image_src, '') NOT IN ('', 'Image src error.') AS has_source
      FROM pin_events)
GROUP BY folder
