SELECT * FROM flight_arrivals_daily
