WITH {{clean_runs}}
{{page_rows}}
f AS (SELECT race_id, horse_no, finish, odds FROM clean_runs),
p AS (SELECT race_id, horse_no, finish, odds FROM latest_rows),
fc AS (SELECT race_id, count(*) AS file_rows FROM f GROUP BY race_id),
pc AS (SELECT race_id, count(*) AS page_rows FROM p GROUP BY race_id),
pairs AS (
  SELECT f.race_id, count(*) AS matched,
         count(CASE WHEN f.finish IS DISTINCT FROM p.finish THEN 1 END) AS finish_diff,
         count(CASE WHEN f.odds IS DISTINCT FROM p.odds THEN 1 END) AS odds_diff
  FROM f JOIN p ON f.race_id = p.race_id AND f.horse_no = p.horse_no GROUP BY f.race_id
)
SELECT fc.race_id, CAST(file_rows AS BIGINT) AS file_rows, CAST(page_rows AS BIGINT) AS page_rows,
       CAST(COALESCE(matched, 0) AS BIGINT) AS matched, CAST(COALESCE(finish_diff, 0) AS BIGINT) AS finish_diff,
       CAST(COALESCE(odds_diff, 0) AS BIGINT) AS odds_diff
FROM fc JOIN pc ON fc.race_id = pc.race_id LEFT JOIN pairs ON fc.race_id = pairs.race_id
