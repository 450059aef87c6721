-- Driver records with whitespace runs collapsed, edges trimmed and text lower-cased.
SELECT lower(replace(trim(regexp_replace(driver_id, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS driver_id, lower(replace(trim(regexp_replace(name, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS name, lower(replace(trim(regexp_replace(platform, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS platform, lower(replace(trim(regexp_replace(city, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS city, lower(replace(trim(regexp_replace(age, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS age, lower(replace(trim(regexp_replace(rating, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS rating, lower(replace(trim(regexp_replace(total_rides, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS total_rides, lower(replace(trim(regexp_replace(vehicle_type, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS vehicle_type, lower(replace(trim(regexp_replace(joined_on, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))) AS joined_on
FROM driver_records
