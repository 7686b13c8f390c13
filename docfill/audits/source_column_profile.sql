WITH cells AS (
    SELECT 'user_account' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_account)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'wallet_account_record', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wallet_account_record)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pay_record', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pay_record)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency FROM cells
), declared AS (
    SELECT DISTINCT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('user_account', 'wallet_account_record', 'pay_record')
)
SELECT table_name, column_name, count(frequency) AS row_count,
       count(frequency) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
       coalesce(max(frequency), 0) AS top_count
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
