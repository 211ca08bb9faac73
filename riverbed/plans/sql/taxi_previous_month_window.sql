-- Yellow rows landed in June 2024, the month before 2024-07-15.
SELECT vendorid, tpep_pickup_datetime, total_amount, year, month FROM yellow_trips WHERE year = 2024 AND month = 6
