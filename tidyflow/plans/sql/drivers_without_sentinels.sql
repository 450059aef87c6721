-- Driver records with exact placeholder cells turned into NULL.
SELECT CASE WHEN driver_id IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE driver_id END AS driver_id, CASE WHEN name IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE name END AS name, CASE WHEN platform IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE platform END AS platform, CASE WHEN city IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE city END AS city, CASE WHEN age IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE age END AS age, CASE WHEN rating IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE rating END AS rating, CASE WHEN total_rides IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE total_rides END AS total_rides, CASE WHEN vehicle_type IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN joined_on IN ('na', 'n/a', 'null', 'none', 'unknown', '') THEN NULL ELSE joined_on END AS joined_on
FROM driver_records
