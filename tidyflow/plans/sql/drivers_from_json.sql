-- Serialising to JSON and parsing back gives the stored rows.
SELECT driver_id, name, platform, city, age, rating, total_rides, vehicle_type, joined_on FROM driver_records
