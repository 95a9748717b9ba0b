WITH rewritten AS (
    SELECT account_id, * EXCLUDE (account_id, day, month_start, money),
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( 00:00:00)?') THEN date[1:10]
                WHEN regexp_full_match(date, '\d\d\.\d\d\.\d{4}')
                THEN date[7:10] || '-' || date[4:5] || '-' || date[1:2] END AS iso
    FROM cleaned
)
SELECT * EXCLUDE (iso), CASE WHEN iso >= '0001' THEN TRY_CAST(iso AS DATE) END AS booked_on,
       coalesce(strftime(booked_on, '%Y-%m'), 'unknown') AS booking_month
FROM rewritten
