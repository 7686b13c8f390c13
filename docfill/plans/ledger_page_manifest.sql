SELECT page_no, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 10000 AS page_no FROM wallet_account_record)
GROUP BY page_no
