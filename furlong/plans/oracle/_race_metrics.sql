ranked AS (
  SELECT method, race_id, label,
         row_number() OVER (PARTITION BY method, race_id ORDER BY score DESC, horse_no ASC NULLS LAST) AS rk,
         count(*) OVER (PARTITION BY method, race_id) AS n,
         sum(label) OVER (PARTITION BY method, race_id) AS positives
  FROM labelled
),
per_race AS (
  SELECT method, race_id, max(positives) AS positives,
         sum(CASE WHEN rk <= 3 THEN label ELSE 0 END) AS hits,
         sum(CASE WHEN rk <= 3 THEN label / log2(rk + 1) ELSE 0 END) AS dcg,
         (CASE WHEN max(positives) >= 1 THEN 1.0 ELSE 0.0 END
          + CASE WHEN max(positives) >= 2 THEN 1.0 / log2(3) ELSE 0.0 END
          + CASE WHEN max(positives) >= 3 THEN 1.0 / log2(4) ELSE 0.0 END) AS ideal
  FROM ranked WHERE n >= 3 GROUP BY method, race_id
),
race_summary AS (
  SELECT method, count(*) AS races,
         avg(hits / 3.0) AS precision_at_3,
         avg(hits / greatest(positives, 1)) AS recall_at_3,
         avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate_at_3,
         avg(CASE WHEN positives > 0 THEN dcg / ideal ELSE 0.0 END) AS ndcg_at_3
  FROM per_race GROUP BY method
),
