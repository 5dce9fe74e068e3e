-- Verdicts, misfiled rows and repeats per trip file.
SELECT service_type, source_file, count(*) AS row_count,
       count(*) FILTER (verdict = 'incomplete') AS incomplete_rows,
       count(*) FILTER (verdict = 'not_positive') AS not_positive_rows,
       count(*) FILTER (verdict = 'valid') AS valid_rows,
       count(*) FILTER (pickup_datetime IS NULL OR NOT contains(source_file, strftime(pickup_datetime, '%Y-%m')))
           AS misfiled_rows,
       count(*) - count(DISTINCT whole_row) AS repeated_rows
FROM trip_rows AS whole_row
GROUP BY ALL
