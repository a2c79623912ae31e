WITH {{clean_runs}}
cells AS (
  SELECT CAST((race_id // 1000000) % 10000 AS INTEGER) AS venue, surface,
         CASE WHEN distance IS NULL THEN NULL WHEN distance <= 1300 THEN 'sprint' WHEN distance <= 1899 THEN 'mile'
              WHEN distance <= 2100 THEN 'intermediate' WHEN distance <= 2700 THEN 'long' ELSE 'extended' END AS distance_band,
         CASE WHEN horse_no IS NULL THEN NULL WHEN horse_no <= 4 THEN 'inner' WHEN horse_no <= 9 THEN 'middle'
              ELSE 'outer' END AS draw_band,
         count(*) AS runners, count(CASE WHEN finish <= 3 THEN 1 END) AS top3
  FROM clean_runs GROUP BY 1, 2, 3, 4
),
course AS (
  SELECT venue, surface, distance_band, CAST(sum(top3) AS DOUBLE) / sum(runners) AS course_rate
  FROM cells GROUP BY 1, 2, 3
)
SELECT c.venue, c.surface, c.distance_band, c.draw_band, CAST(c.runners AS BIGINT) AS runners,
       CAST(c.top3 AS BIGINT) AS top3, CAST(c.top3 AS DOUBLE) / c.runners AS top_three_rate, k.course_rate,
       CAST(c.top3 AS DOUBLE) / c.runners - k.course_rate AS lift
FROM cells c JOIN course k ON c.venue IS NOT DISTINCT FROM k.venue AND c.surface IS NOT DISTINCT FROM k.surface
  AND c.distance_band IS NOT DISTINCT FROM k.distance_band
