-- Groups of flight rows identical in every column, with two or more copies.
SELECT flight_id, flight_no, carrier, departure_airport, arrival_airport, departure_time,
       actual_departure, actual_arrival, status, aircraft_code, seats, recorded_at, remarks,
       count(*) AS copies
FROM flights
GROUP BY ALL
HAVING count(*) >= 2
