WITH names AS (
    SELECT voter_name, count(*) AS n_votes,
           regexp_extract_all(voter_name, '[^ \t\n\v\f\r]+') AS pieces
    FROM voters
    WHERE voter_name IS NOT NULL
    GROUP BY voter_name
)
SELECT voter_name, n_votes,
       concat(array_to_string([piece[1] || '. ' FOR piece IN pieces[:-2]], ''), pieces[-1])
           AS short_name
FROM names
