-- uses: zoned_pickups
WITH daily AS (
    SELECT objectid, pickup_date AS day, count(*) AS n FROM zoned_pickups WHERE pickup_date IS NOT NULL GROUP BY ALL
), heard AS (
    SELECT day FROM (SELECT day, sum(n) AS n FROM daily GROUP BY day) QUALIFY n >= 0.001e0 * max(n) OVER ()
), spells AS (
    SELECT day, sum(breaks) OVER (ORDER BY day) AS spell
    FROM (SELECT day, coalesce(day - lag(day) OVER (ORDER BY day) > 8, true)::INT AS breaks FROM heard)
), judged AS (
    SELECT opening + unnest(range(28, closing - opening + 1))::INT AS judged_day, closing
    FROM (SELECT min(day) AS opening, max(day) AS closing FROM spells GROUP BY spell)
), compared AS (
    SELECT objectid, judged_day, closing, coalesce(sum(n) FILTER (day = judged_day), 0)::BIGINT AS pickups,
           coalesce(sum(n) FILTER (judged_day - day IN (7, 14, 21, 28)), 0) / 4 AS expected
    FROM (SELECT objectid, judged_day, closing FROM taxi_zones, judged) LEFT JOIN daily USING (objectid)
    GROUP BY objectid, judged_day, closing
)
SELECT objectid, worst_date,
       arg_min(pickups, judged_day) AS pickups,
       arg_min(expected, judged_day) AS expected,
       (min(judged_day - worst_date) FILTER (pickups >= 0.9e0 * expected))::INT AS days_to_recover
FROM compared JOIN (
    SELECT judged_day AS worst_date, closing AS last_date
    FROM compared
    GROUP BY judged_day, closing
    ORDER BY sum(pickups - expected), judged_day
    LIMIT 1
) ON judged_day BETWEEN worst_date AND last_date
GROUP BY objectid, worst_date
