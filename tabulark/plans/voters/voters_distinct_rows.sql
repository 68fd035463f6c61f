SELECT vote_date, title, voter_name, count(*) AS n_copies
FROM voters
GROUP BY ALL
