WITH words AS (
    SELECT true AS spam, unnest(string_split(line, ' ')) AS word FROM spam_lines
    UNION ALL
    SELECT false, unnest(string_split(line, ' ')) FROM non_spam_lines
)
SELECT word, count(*) FILTER (spam) AS n_spam, count(*) FILTER (NOT spam) AS n_non_spam,
       count(*) AS n_total
FROM words
GROUP BY word
