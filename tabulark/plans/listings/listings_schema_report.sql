WITH described AS (
    SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS ordinal,
           MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'VARCHAR': 'string'}[column_type] AS data_type
    FROM (DESCRIBE listings)
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM listings) ON COLUMNS(*)
    INTO NAME column_name VALUE n_filled
), counted AS (
    SELECT *, (SELECT count(*) FROM listings) AS n_rows FROM filled
)
SELECT column_name, ordinal, data_type, n_rows, n_rows - n_filled AS n_null,
       n_null / nullif(n_rows, 0) AS null_share
FROM described
JOIN counted USING (column_name)
