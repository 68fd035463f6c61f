SELECT line_id, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS word_no, unnest(words) AS word
FROM (SELECT line_id, string_split(line, ' ') AS words FROM spam_lines)
