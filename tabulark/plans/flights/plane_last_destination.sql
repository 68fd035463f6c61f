SELECT tailnum, record_id, dest
FROM flights
WHERE tailnum IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY tailnum)
