WITH paused AS (
    SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY account_id ORDER BY posted_at) AS pause
    FROM new_bookings WHERE account_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY account_id ORDER BY posted_at) AS session_no
    FROM paused
)
SELECT account_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS bookings,
       CAST(coalesce(sum(money), 0) AS DOUBLE) AS total_amount
FROM numbered
GROUP BY account_id, session_no
