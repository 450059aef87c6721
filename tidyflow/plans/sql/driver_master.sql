-- One row for each driver: the value that all cleaned records agree on, column by column, and the columns in dispute.
WITH cleaned AS (
WITH uniq AS (SELECT DISTINCT * FROM (SELECT CASE WHEN lower(replace(trim(regexp_replace(NULLIF(driver_id, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(driver_id, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS driver_id, CASE WHEN lower(replace(trim(regexp_replace(NULLIF(name, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(name, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS name, CASE WHEN lower(replace(trim(regexp_replace(NULLIF(platform, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(platform, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS platform, CASE WHEN lower(replace(trim(regexp_replace(NULLIF(city, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(city, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS city, CASE WHEN lower(replace(trim(regexp_replace(NULLIF(age, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(age, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS age, CASE WHEN lower(replace(trim(regexp_replace(NULLIF(rating, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(rating, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS rating, CASE WHEN lower(replace(trim(regexp_replace(NULLIF(total_rides, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(total_rides, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS total_rides, CASE WHEN lower(replace(trim(regexp_replace(NULLIF(vehicle_type, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(vehicle_type, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS vehicle_type, CASE WHEN lower(replace(trim(regexp_replace(NULLIF(joined_on, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE lower(replace(trim(regexp_replace(NULLIF(joined_on, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) END AS joined_on FROM driver_records)),
parsed AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(trim(replace(age, ' yrs', ''), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS age_int FROM uniq)
SELECT driver_id, name, platform, city,
       CASE WHEN age_int BETWEEN 18 AND 65 THEN age_int END AS age,
       rating, total_rides, vehicle_type, joined_on
FROM parsed
)
SELECT driver_id, CASE WHEN min(name) = max(name) THEN min(name) END AS name, CASE WHEN min(platform) = max(platform) THEN min(platform) END AS platform, CASE WHEN min(city) = max(city) THEN min(city) END AS city, CASE WHEN min(age) = max(age) THEN min(age) END AS age, CASE WHEN min(rating) = max(rating) THEN min(rating) END AS rating, CASE WHEN min(total_rides) = max(total_rides) THEN min(total_rides) END AS total_rides, CASE WHEN min(vehicle_type) = max(vehicle_type) THEN min(vehicle_type) END AS vehicle_type, CASE WHEN min(joined_on) = max(joined_on) THEN min(joined_on) END AS joined_on,
       list_filter([CASE WHEN min(name) <> max(name) THEN 'name' END, CASE WHEN min(platform) <> max(platform) THEN 'platform' END, CASE WHEN min(city) <> max(city) THEN 'city' END, CASE WHEN min(age) <> max(age) THEN 'age' END, CASE WHEN min(rating) <> max(rating) THEN 'rating' END, CASE WHEN min(total_rides) <> max(total_rides) THEN 'total_rides' END, CASE WHEN min(vehicle_type) <> max(vehicle_type) THEN 'vehicle_type' END, CASE WHEN min(joined_on) <> max(joined_on) THEN 'joined_on' END], lambda x: x IS NOT NULL) AS disputed
FROM cleaned WHERE driver_id IS NOT NULL GROUP BY driver_id
