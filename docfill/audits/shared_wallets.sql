SELECT h.*, count(p.id) AS postings, count(*) FILTER (p.first_topup) AS first_topup_rows,
       h.accounts * count(p.id) AS joined_rows
FROM (
    SELECT wallet_no, count(*) AS accounts, min(id) AS lowest_user_id, max(id) AS winning_user_id
    FROM user_account WHERE wallet_no IS NOT NULL GROUP BY wallet_no HAVING count(*) > 1
) h
LEFT JOIN postings p ON p.wallet_no = h.wallet_no
GROUP BY h.wallet_no, h.accounts, h.lowest_user_id, h.winning_user_id
