-- Every time text of the source tables, with its wall-clock time and epoch milliseconds.
SELECT raw, clock,
       CASE WHEN raw IS NULL OR raw = '' OR starts_with(raw, '0000-00-00') THEN 'missing'
            WHEN clock IS NULL THEN 'invalid' ELSE 'valid' END AS time_state,
       CASE WHEN time_state = 'missing' THEN 0 ELSE epoch_ms(clock) - 28800000 END AS millis
FROM (
    SELECT raw,
           CASE WHEN TRY_CAST(part.y AS INT) > 0 AND TRY_CAST(part.h AS INT) < 24
                 AND TRY_CAST(part.i AS INT) < 60 AND TRY_CAST(part.s AS INT) < 60
                THEN TRY(make_timestamp(part.y::INT, part.m::INT, part.d::INT,
                                        part.h::INT, part.i::INT, part.s::INT)) END AS clock
    FROM (
        SELECT raw,
               regexp_extract(raw, '^(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?:\D|$)',
                              ['y', 'm', 'd', 'h', 'i', 's']) AS part
        FROM (SELECT booked_time AS raw FROM wallet_account_record
              UNION SELECT pay_time FROM pay_record)
    )
)
