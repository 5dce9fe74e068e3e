-- Every usable pair of coordinate texts, projected to EPSG:2263 by way of the isometric latitude.
WITH cone AS (
    SELECT sqrt(1 - pow(1 - 1 / 298.257222101::DOUBLE, 2)) AS e,
           [radians(41 + 2 / 60), radians(40 + 40 / 60), radians(40 + 10 / 60)] AS parallels,
           [cos(p) / sqrt(1 - pow(e * sin(p), 2)) FOR p IN parallels] AS m,
           [asinh(tan(p)) - e * atanh(e * sin(p)) FOR p IN parallels] AS psi
), constants AS (
    SELECT e, psi[3] AS origin_psi, ln(m[1] / m[2]) / (psi[2] - psi[1]) AS n,
           6378137 / (1200 / 3937) * m[1] * exp(n * psi[1]) / n AS scale
    FROM cone
), texts AS (
    SELECT stop_lon AS lon_text, stop_lat AS lat_text FROM gtfs_stops
    UNION SELECT shape_pt_lon, shape_pt_lat FROM gtfs_shapes
), polar AS (
    SELECT lon_text, lat_text, lons.number AS lon, lats.number AS lat, n * radians(lon + 74) AS angle,
           scale * exp(-n * (asinh(tan(radians(lat))) - e * atanh(e * sin(radians(lat))))) AS radius,
           scale * exp(-n * origin_psi) AS origin_radius
    FROM (SELECT lon_text, lat_text, unnest(plane) FROM (SELECT *, (SELECT c FROM constants c) AS plane FROM texts))
    JOIN decimal_numbers lons ON lon_text = lons.text
    JOIN decimal_numbers lats ON lat_text = lats.text
    WHERE abs(lons.number) <= 180 AND abs(lats.number) < 90
)
SELECT lon_text, lat_text, lon, lat, 984250 + radius * sin(angle) AS x, origin_radius - radius * cos(angle) AS y
FROM polar
