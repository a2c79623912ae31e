WITH rows AS (SELECT DISTINCT * FROM odds_snapshots),
flagged AS (
  SELECT *, max(captured_at) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM rows
)
SELECT CAST(captured_at AS DATE) AS capture_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN captured_at < seen - INTERVAL 1 HOUR THEN 1 END) AS BIGINT) AS late_rows,
       CAST(max(date_diff('second', captured_at, received_at)) AS BIGINT) AS max_delay_seconds
FROM flagged GROUP BY 1
