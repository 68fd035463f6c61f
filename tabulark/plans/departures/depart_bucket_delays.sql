WITH usable AS (
    SELECT * FROM departures WHERE COLUMNS(* EXCLUDE (flight)) IS NOT NULL AND NOT isnan(depart)
)
SELECT org,
       CAST(CASE WHEN depart BETWEEN 0 AND 24 THEN least(floor(floor(depart) / 3), 7) ELSE -1 END
            AS INTEGER) AS depart_bucket,
       count(*) AS n_flights, count(*) FILTER (delay >= 15) AS n_delayed,
       n_delayed / n_flights AS delayed_share
FROM usable
GROUP BY org, depart_bucket
