SELECT pay_no, count(*) AS row_count, count(*) FILTER (first_topup) AS qualifying_rows,
       count(DISTINCT (wallet_no, amount, booked_time)) FILTER (first_topup) AS variants,
       bool_or(represents AND first_topup) AS lowest_qualifies
FROM postings
WHERE pay_no <> '' AND NOT refunded
GROUP BY pay_no
HAVING qualifying_rows > 0 AND (qualifying_rows < row_count OR variants > 1)
