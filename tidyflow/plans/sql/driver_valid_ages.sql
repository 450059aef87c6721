-- Lenient ages kept only between 18 and 65.
WITH a AS (
  SELECT driver_id,
         TRY_CAST(NULLIF(regexp_extract(trim(age, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS age_int
  FROM driver_records)
SELECT driver_id, CASE WHEN age_int BETWEEN 18 AND 65 THEN age_int END AS age FROM a
