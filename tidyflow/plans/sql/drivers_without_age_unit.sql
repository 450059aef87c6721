-- Driver records with every ' yrs' deleted from age.
SELECT driver_id, name, platform, city, replace(age, ' yrs', '') AS age, rating, total_rides, vehicle_type, joined_on
FROM driver_records
