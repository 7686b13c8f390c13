SELECT wallet_no, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM wallet_account_record
WHERE wallet_no IS NOT NULL
GROUP BY wallet_no
QUALIFY estimated_rows * 1000 > total_rows
