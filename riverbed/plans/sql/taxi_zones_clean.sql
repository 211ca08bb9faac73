-- Zones with a borough; Boro service zones renamed to Green.
SELECT locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones WHERE borough IS NOT NULL AND borough <> 'N/A'
