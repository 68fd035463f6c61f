WITH named AS (
    SELECT *, string_split_regex(voter_name, '[ \t\n\v\f\r]') AS pieces
    FROM voters
    WHERE voter_name IS NOT NULL
)
SELECT coalesce(array_to_string(pieces[:-2], ' '), '') AS first_and_middle_name,
       pieces[-1] AS last_name, count(*) AS n_votes,
       count(*) FILTER (title = 'Mayor') AS n_as_mayor, count(DISTINCT vote_date) AS n_dates
FROM named
GROUP BY ALL
