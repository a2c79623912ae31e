WITH {{labelled}}
agg AS (
  SELECT method, count(*) AS rows,
         count(CASE WHEN score >= 0.25 AND label = 1 THEN 1 END) AS tp,
         count(CASE WHEN score >= 0.25 THEN 1 END) AS predicted,
         count(CASE WHEN label = 1 THEN 1 END) AS positives,
         count(CASE WHEN (score >= 0.25) = (label = 1) THEN 1 END) AS correct
  FROM labelled GROUP BY method
),
m AS (
  SELECT method, rows, CASE WHEN rows > 0 THEN CAST(correct AS DOUBLE) / rows ELSE 0.0 END AS accuracy,
         CASE WHEN predicted > 0 THEN CAST(tp AS DOUBLE) / predicted ELSE 0.0 END AS precision,
         CASE WHEN positives > 0 THEN CAST(tp AS DOUBLE) / positives ELSE 0.0 END AS recall
  FROM agg
)
SELECT method, CAST(rows AS BIGINT) AS rows, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM m
