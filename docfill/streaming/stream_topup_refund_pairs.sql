SELECT t.id AS topup_id, r.id AS refund_id, pay_no, t.wallet_no,
       date_diff('second', t.clock, r.clock) AS gap_seconds
FROM postings t JOIN postings r USING (pay_no)
WHERE pay_no <> '' AND t.first_topup AND r.blocking AND gap_seconds BETWEEN 0 AND 2592000
