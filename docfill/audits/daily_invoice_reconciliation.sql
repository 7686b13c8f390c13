SELECT form,
       CASE WHEN pay_time <> 0 AND pay_time BETWEEN -62135625600000 AND 253402271999999
            THEN epoch_ms(pay_time + 28800000)::DATE END AS pay_day,
       count(*) FILTER (is_fresh) AS fresh_documents, count(*) FILTER (NOT is_fresh) AS stored_documents,
       TRY_CAST(coalesce(sum(cost_count) FILTER (is_fresh), 0) AS BIGINT) AS fresh_amount,
       TRY_CAST(coalesce(sum(cost_count) FILTER (NOT is_fresh), 0) AS BIGINT) AS stored_amount,
       coalesce(fresh_documents = stored_documents AND fresh_amount = stored_amount, false) AS balanced
FROM (
    SELECT *, true AS is_fresh FROM fresh_documents
    UNION ALL
    SELECT *, false FROM invoice WHERE cost_type = 1 AND form IN ('wallet_account_record', 'pay_record')
)
GROUP BY form, pay_day
