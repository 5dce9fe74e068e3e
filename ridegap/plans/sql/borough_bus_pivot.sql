-- Airport trips by borough and bus coverage.
SELECT borough, bus_and_subway + bus_only AS covered, subway_only + gap AS uncovered FROM borough_status_pivot
