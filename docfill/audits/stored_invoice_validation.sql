SELECT * FROM (
    SELECT doc_id,
           unnest([
               CASE WHEN coalesce(user_id, '') = '' THEN 'no_user' END,
               CASE WHEN coalesce(cost_count, 0) <= 0 THEN 'bad_amount' END,
               CASE WHEN cost_type IS NULL OR cost_type NOT IN (1, 2, 3, 4) THEN 'bad_cost_type' END,
               CASE WHEN status IS NULL OR status NOT IN (0, 1, 2, 9) THEN 'bad_status' END,
               CASE WHEN coalesce(pay_time, 0) = 0 THEN 'no_time' END,
               CASE WHEN trade_no <> '' AND trade_no <> doc_id THEN 'id_mismatch' END,
               CASE WHEN status IN (1, 2) AND coalesce(application_id, '') = '' THEN 'no_application' END
           ]) AS rule_name,
           form
    FROM invoice
)
WHERE rule_name IS NOT NULL
