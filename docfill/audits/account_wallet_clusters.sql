WITH RECURSIVE links AS (
    SELECT id::VARCHAR AS user_id, wallet_no FROM user_account WHERE wallet_no <> ''
    UNION
    SELECT doc_id, wallet_no FROM wallet_user_id WHERE wallet_no <> ''
), neighbours AS (
    SELECT DISTINCT a.wallet_no, b.wallet_no AS other FROM links a JOIN links b USING (user_id)
), reachable AS (
    SELECT wallet_no, other FROM neighbours
    UNION
    SELECT r.wallet_no, n.other FROM reachable r JOIN neighbours n ON n.wallet_no = r.other
), members AS (
    SELECT * FROM links JOIN (SELECT wallet_no, min(other) AS root FROM reachable GROUP BY wallet_no) USING (wallet_no)
)
SELECT DISTINCT user_id, cluster_id, cluster_users, cluster_wallets
FROM members
JOIN (
    SELECT root, min(user_id) AS cluster_id, count(DISTINCT user_id) AS cluster_users,
           count(DISTINCT wallet_no) AS cluster_wallets
    FROM members GROUP BY root
) USING (root)
