-- Listed zones that are no real place.
SELECT locationid FROM zone_lookup WHERE zone IN ('Outside of NYC', 'N/A')
