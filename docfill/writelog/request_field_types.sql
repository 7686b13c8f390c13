SELECT index_name, key AS field_name, kind AS json_type, count(*) AS requests,
       min(request_id) AS first_request_id,
       count(*) FILTER (kind <> 'null') OVER (PARTITION BY index_name, key) > 1 AS conflicting
FROM json_members
GROUP BY index_name, key, kind
