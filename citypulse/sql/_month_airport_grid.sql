SELECT CAST(m AS INTEGER) AS month, a AS airport
FROM range(1, 13) r(m), (VALUES ('EWR'), ('JFK'), ('LGA')) v(a)
