-- Each hour's period of the day.
SELECT *, if(departure_hour IN (7, 8, 9, 16, 17, 18, 19), 'peak', 'offpeak') AS period FROM weekday_trips
