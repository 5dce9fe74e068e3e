"""Default study parameters. Every function that uses one accepts an override."""

# Zone id of the airport.
ORIGIN_ID = 132

# Number of new-route candidates to return.
TOP_N = 15

# Morning and evening rush hours.
PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)

# Placeholder names in the zone lookup that are not real bus destinations.
PSEUDO_ZONES = ("Outside of NYC", "N/A")

FEET_PER_MILE = 5280.0

# Maximum walking distance to a station: a quarter mile.
WALK_FT = 1320.0
