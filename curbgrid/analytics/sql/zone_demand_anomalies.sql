-- uses: zoned_pickups
SELECT objectid, day AS pickup_date, count(*) FILTER (day = p.pickup_date) AS pickups,
       count(*) FILTER (day - p.pickup_date IN (7, 14, 21, 28)) / 4 AS expected,
       (pickups - expected) / sqrt(expected + 1) AS score,
       CASE WHEN score >= 3 THEN 'surge' WHEN score <= -3 THEN 'drop' ELSE 'usual' END AS status
FROM (SELECT objectid, DATE '2024-02-12' + unnest(range(28))::INT AS day FROM taxi_zones)
LEFT JOIN zoned_pickups p USING (objectid)
GROUP BY objectid, day
