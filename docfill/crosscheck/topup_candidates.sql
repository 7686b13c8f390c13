-- The postings that the top-up job selects, each with the user it credits.
SELECT p.*, owners.user_id
FROM postings p
JOIN (SELECT wallet_no, max(id) AS user_id FROM user_account GROUP BY wallet_no) owners USING (wallet_no)
WHERE pay_no <> '' AND represents AND first_topup AND NOT refunded
