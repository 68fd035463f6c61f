WITH usable AS (
    SELECT * FROM departures WHERE COLUMNS(* EXCLUDE (flight)) IS NOT NULL AND NOT isnan(depart)
), origins AS (
    SELECT org, row_number() OVER (ORDER BY count(*) DESC, org) - 1 AS org_no,
           count(*) OVER () - 1 AS org_slots
    FROM usable
    GROUP BY org
), carriers AS (
    SELECT carrier, row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS carrier_no,
           count(*) OVER () - 1 AS carrier_slots
    FROM usable
    GROUP BY carrier
)
SELECT record_id, CAST(org_no AS INTEGER) AS org_idx, CAST(carrier_no AS INTEGER) AS carrier_idx,
       [CAST(slot = org_no AS INTEGER) FOR slot IN range(org_slots)] AS org_dummy,
       [CAST(slot = carrier_no AS INTEGER) FOR slot IN range(carrier_slots)] AS carrier_dummy
FROM usable
JOIN origins USING (org)
JOIN carriers USING (carrier)
