SELECT column_name, category, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1
            AS INTEGER) AS category_index
FROM flights UNPIVOT (category FOR column_name IN (carrier, dest))
GROUP BY column_name, category
