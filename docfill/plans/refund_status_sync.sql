SELECT * EXCLUDE (hit) REPLACE (CASE WHEN hit THEN 9 ELSE marked.status END AS status),
       coalesce(hit AND marked.status IN (1, 2), false) AS needs_reversal
FROM (
    SELECT *, form = 'wallet_account_record'
              AND doc_id IN (SELECT pay_no FROM postings WHERE blocking AND pay_no <> '') AS hit
    FROM invoice
) marked
