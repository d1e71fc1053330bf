-- uses: zoned_pickups
SELECT objectid, pickup_date, coalesce(nullif(upper(trim(payment_type, ' ')), ''), 'UNKNOWN') AS payment,
       count(*) AS trips,
       round(coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0), 2) AS revenue,
       round(coalesce(sum(tip_amount) FILTER (isfinite(tip_amount)), 0), 2) AS tips
FROM zoned_pickups
WHERE pickup_date IS NOT NULL
GROUP BY ALL
