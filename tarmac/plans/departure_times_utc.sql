-- Every flight's departure as UTC wall-clock time and UTC date.
SELECT flight_id, departure_time, departure_time AT TIME ZONE 'UTC' AS departure_utc,
       CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt
FROM flights
