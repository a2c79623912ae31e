WITH outcome AS (
  SELECT TRY_CAST(trim(race_id) AS BIGINT) AS race_id, horse, min(CASE WHEN isfinite(price) AND price > 0 THEN price END) AS odds,
         coalesce(bool_or(translate(finish, '０１２３４５６７８９', '0123456789') = '1'), false) AS won
  FROM (SELECT *, TRY_CAST(trim(odds) AS DOUBLE) AS price FROM result_rows) GROUP BY 1, 2
),
backable AS (
  SELECT s.*, o.odds, o.won FROM runner_scores s JOIN outcome o USING (race_id, horse) WHERE o.odds IS NOT NULL
),
picks AS (
  SELECT method, odds, won FROM backable
  QUALIFY row_number() OVER (PARTITION BY method, race_id ORDER BY score DESC NULLS LAST, horse_no NULLS LAST, horse) = 1
  UNION ALL
  SELECT 'favourite', odds, won FROM backable
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY odds, horse_no NULLS LAST, horse) = 1
)
SELECT method, count(*) AS bets, count_if(won) AS wins, sum(CASE WHEN won THEN odds ELSE 0 END) AS returned,
       sum(CASE WHEN won THEN odds ELSE 0 END) / count(*) AS return_rate
FROM picks GROUP BY method
