-- Licence codes with their trips and operator.
SELECT hvfhs_license_num, count(*) AS trip_count, operator FROM trip_rows WHERE service_type = 'hvfhv' GROUP BY ALL
