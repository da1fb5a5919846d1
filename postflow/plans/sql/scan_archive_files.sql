SELECT unnest({{decoded_pin}}) FROM {{decoded_files}} WHERE NOT is_blank
