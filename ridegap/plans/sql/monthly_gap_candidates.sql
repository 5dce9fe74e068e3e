-- The 15 busiest gaps of each month.
WITH kept AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, do_location_id) AS demand_rank,
           do_location_id, zone, count(*) AS trip_count
    FROM valid_trips JOIN zone_transit_status USING (do_location_id)
    ANTI JOIN pseudo_zones ON do_location_id = locationid
    WHERE pu_location_id = 132 AND pickup_datetime IS NOT NULL AND transit_status = 'gap'
    GROUP BY pickup_month, do_location_id, zone
    QUALIFY demand_rank <= 15
)
SELECT this.*, prior.demand_rank AS previous_rank, count(*) OVER (PARTITION BY this.do_location_id) AS months_listed
FROM kept this
LEFT JOIN kept prior
       ON prior.do_location_id = this.do_location_id AND prior.pickup_month + INTERVAL 1 MONTH = this.pickup_month
