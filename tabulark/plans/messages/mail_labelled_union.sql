SELECT 1 AS label, line_id, line FROM spam_lines
UNION ALL
SELECT 0, line_id, line FROM non_spam_lines
