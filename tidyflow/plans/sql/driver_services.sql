-- Picked and renamed driver columns.
SELECT driver_id, platform AS service, age AS age_text FROM driver_records
