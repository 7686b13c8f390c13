SELECT id, pay_no,
       (max(millis) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - millis) // 1000
           AS late_seconds
FROM postings
WHERE time_state = 'valid'
QUALIFY late_seconds > 3600
