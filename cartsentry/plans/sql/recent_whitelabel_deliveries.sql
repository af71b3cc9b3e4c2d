SELECT * FROM deliveries
WHERE whitelabel_id = 1
  AND delivery_created_date_time_utc >= (SELECT cutoff FROM {{run_cutoff}})
