-- Valid rows per zone pair, less their copies and the trips that a refund cancels.
WITH distinct_trips AS (
    SELECT * EXCLUDE (source_file), count(*) AS copies FROM trip_rows GROUP BY ALL
), keyed AS (
    SELECT pu_location_id, do_location_id, fare_amount, verdict, copies,
           struct_pack(*COLUMNS(* EXCLUDE (fare_amount, verdict, copies))) AS rest
    FROM distinct_trips
), charges AS (
    SELECT charge.*, refund.copies IS NOT NULL AS refunded
    FROM keyed charge
    LEFT JOIN keyed refund ON charge.rest IS NOT DISTINCT FROM refund.rest AND charge.fare_amount = -refund.fare_amount
    WHERE charge.verdict = 'valid' AND charge.pu_location_id IS NOT NULL
)
SELECT pu_location_id, do_location_id, sum(copies)::BIGINT AS valid_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (refunded) AS refunded_trips, count(*) FILTER (NOT refunded) AS net_trips,
       sum(if(refunded, fare_amount, 0)) AS refunded_fare, sum(if(refunded, 0, fare_amount)) AS net_fare
FROM charges
GROUP BY ALL
