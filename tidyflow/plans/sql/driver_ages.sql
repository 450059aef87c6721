-- Stored age text converted leniently to a 32-bit integer.
SELECT driver_id,
       TRY_CAST(NULLIF(regexp_extract(trim(age, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS age_int
FROM driver_records
