SELECT u.*, count(a.id) AS loose_accounts, max(a.id) AS loose_user_id
FROM (
    SELECT wallet_no, count(*) AS postings, count(*) FILTER (first_topup) AS first_topup_rows
    FROM postings ANTI JOIN user_account USING (wallet_no)
    GROUP BY wallet_no
) u
LEFT JOIN user_account a
    ON translate(regexp_replace(a.wallet_no, ' +$', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(regexp_replace(u.wallet_no, ' +$', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
