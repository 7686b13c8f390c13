WITH written AS (
    SELECT doc_id, doc_id AS user_id, arg_max(text_value, request_id) AS wallet_no, max(request_id) AS request_id
    FROM json_members
    WHERE index_name = 'wallet_user_id' AND doc_id <> '' AND key = 'walletNo' AND text_value <> ''
    GROUP BY doc_id
)
SELECT * FROM written
UNION ALL
SELECT *, NULL FROM wallet_user_id ANTI JOIN written USING (doc_id)
