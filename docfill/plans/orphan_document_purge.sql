SELECT doc_id, form, trade_no, status, cost_count,
       CASE WHEN status = 0 THEN 'removed' ELSE 'flagged' END AS outcome
FROM invoice i
WHERE trade_no <> ''
  AND (form = 'wallet_account_record'
       AND NOT EXISTS (SELECT 1 FROM wallet_account_record l WHERE l.pay_no = i.trade_no)
       OR form = 'pay_record' AND NOT EXISTS (SELECT 1 FROM pay_record p WHERE p.trade_no = i.trade_no))
