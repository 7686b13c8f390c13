-- The postings that make a cost where case and trailing spaces do not count, each with its user.
WITH folded AS (
    SELECT raw, translate(rtrim(raw, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT pay_no AS raw FROM wallet_account_record
          UNION SELECT wallet_no FROM wallet_account_record
          UNION SELECT wallet_no FROM user_account)
), first_rows AS (
    SELECT p.* FROM postings p JOIN folded ON raw = pay_no
    WINDOW payment AS (PARTITION BY loose)
    QUALIFY id = min(id) OVER payment AND NOT bool_or(blocking) OVER payment
)
SELECT p.id, pay_no, amount_value, millis, max(a.id)::VARCHAR AS user_id
FROM first_rows p
JOIN folded w ON w.raw = p.wallet_no
JOIN (SELECT id, loose FROM user_account JOIN folded ON raw = wallet_no) a ON a.loose = w.loose
WHERE pay_no <> '' AND pay_status = 2 AND operate_type = 1 AND rtrim(operate_des, ' ') = '首次充值'
  AND amount_value IS NOT NULL AND millis IS NOT NULL
GROUP BY ALL
