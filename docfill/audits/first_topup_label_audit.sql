SELECT wallet_no, count(DISTINCT pay_no) AS payments,
       count(DISTINCT pay_no) FILTER (first_topup) AS labelled_payments,
       first(pay_no ORDER BY clock, id) AS earliest_pay_no,
       first(first_topup ORDER BY clock, id) AS earliest_labelled
FROM postings
WHERE pay_status = 2 AND operate_type = 1 AND clock IS NOT NULL AND wallet_no <> '' AND pay_no <> ''
GROUP BY wallet_no
