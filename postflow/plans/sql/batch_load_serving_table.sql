SELECT * FROM {{serving_rows}}
