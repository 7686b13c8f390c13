-- Requests whose body is a strictly valid JSON object. DuckDB also lets trailing commas, NaN and
-- Infinity pass, so those are looked for outside the strings.
SELECT * FROM unique_requests
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
  AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
