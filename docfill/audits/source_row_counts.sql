SELECT job_name, row_count, row_count // 10000 + 1 AS page_count
FROM (
    SELECT 'user_account' AS job_name, count(*) AS row_count FROM user_account
    UNION ALL
    SELECT 'wallet_account_record', count(*) FROM postings WHERE represents AND first_topup AND NOT refunded
    UNION ALL
    SELECT 'pay_record', count(*) FROM pay_record WHERE pay_biz = 4 AND status = 2
)
