WITH loose_costs AS (
    SELECT id, user_id AS loose_user_id FROM loose_topups
), exact_costs AS (
    SELECT id, user_id::VARCHAR AS exact_user_id FROM topup_candidates
    WHERE amount_value IS NOT NULL AND millis IS NOT NULL
)
SELECT id, exact_user_id, loose_user_id,
       CASE WHEN loose_user_id IS NULL THEN 'only_exact'
            WHEN exact_user_id IS NULL THEN 'only_loose' ELSE 'other_user' END AS effect
FROM exact_costs FULL JOIN loose_costs USING (id)
WHERE exact_user_id IS DISTINCT FROM loose_user_id
