SELECT pay_no, wallet_no, amount_value AS topup_amount, refunds, total::BIGINT AS refunded_amount,
       (amount_value - total)::BIGINT AS remaining_amount
FROM postings
JOIN (
    SELECT pay_no, count(*) AS refunds, sum(abs(amount_value::HUGEINT)) AS total
    FROM postings WHERE blocking GROUP BY pay_no HAVING count(amount_value) = count(*)
) USING (pay_no)
WHERE pay_no <> '' AND represents AND first_topup AND total < amount_value
