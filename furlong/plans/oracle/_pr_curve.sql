per_score AS (
  SELECT method, score, count(*) AS n, sum(label) AS pos FROM labelled GROUP BY method, score
),
curve AS (
  SELECT method, score AS threshold,
         sum(n) OVER w AS predicted, sum(pos) OVER w AS tp,
         sum(n) OVER (PARTITION BY method) AS rows, sum(pos) OVER (PARTITION BY method) AS positives
  FROM per_score
  WINDOW w AS (PARTITION BY method ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
best AS (
  SELECT method, threshold,
         CASE WHEN tp > 0 THEN 2.0 * tp / (predicted + positives) ELSE 0.0 END AS f1,
         CAST(tp AS DOUBLE) / predicted AS precision,
         CASE WHEN positives > 0 THEN CAST(tp AS DOUBLE) / positives ELSE 0.0 END AS recall,
         CAST(tp + (rows - positives) - (predicted - tp) AS DOUBLE) / rows AS accuracy
  FROM curve
  QUALIFY row_number() OVER (PARTITION BY method ORDER BY CASE WHEN tp > 0 THEN 2.0 * tp / (predicted + positives) ELSE 0.0 END DESC, threshold ASC) = 1
),
