WITH usable AS (
    SELECT * FROM departures WHERE COLUMNS(* EXCLUDE (flight)) IS NOT NULL AND NOT isnan(depart)
)
SELECT record_id, mon, dom, dow, carrier, org, depart, duration, delay,
       CAST(round(mile * 1.60934) AS DOUBLE) AS km, CAST(delay >= 15 AS INTEGER) AS label
FROM usable
