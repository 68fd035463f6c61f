WITH usable AS (
    SELECT * FROM departures WHERE COLUMNS(* EXCLUDE (flight)) IS NOT NULL AND NOT isnan(depart)
)
SELECT record_id, carrier, org, depart
FROM usable
WHERE depart NOT BETWEEN 0 AND 24
