SELECT row_number() OVER (ORDER BY id) - 1 AS row_offset, *
FROM wallet_account_record
QUALIFY row_offset // 10000 = count(*) OVER () // 20000
