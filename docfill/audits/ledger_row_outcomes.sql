SELECT id, pay_no,
       CASE WHEN coalesce(pay_no, '') = '' THEN 'no_pay_no'
            WHEN refunded THEN 'refunded'
            WHEN NOT represents THEN 'not_representative'
            WHEN NOT first_topup THEN 'not_first_topup'
            WHEN NOT EXISTS (SELECT 1 FROM user_account a WHERE a.wallet_no = p.wallet_no) THEN 'no_account'
            WHEN millis IS NULL THEN 'bad_time'
            WHEN amount_value IS NULL THEN 'bad_amount'
            ELSE 'written' END AS outcome
FROM postings p
