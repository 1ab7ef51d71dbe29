SELECT * FROM clean_taxi_trips
