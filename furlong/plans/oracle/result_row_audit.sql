WITH tagged AS (
  SELECT *, CASE
      WHEN surface IS NOT DISTINCT FROM '障' THEN 'jump'
      WHEN odds IS NOT DISTINCT FROM '---' THEN 'void_odds'
      WHEN finish IS NULL OR NOT regexp_full_match(translate(finish, '０１２３４５６７８９', '0123456789'), '[0-9]+') THEN 'no_finish'
      WHEN {{jp_date}} IS NULL THEN 'bad_date' END AS reason
  FROM result_rows
),
groups AS (
  SELECT source_file, reason, count(*) AS copies FROM tagged
  GROUP BY race_id, horse, horse_no, race_date, finish, odds, weight_carried, final_3f, going, surface,
           distance, jockey, race_class, meeting, sex, age, source_file, reason
)
SELECT TRY_CAST(substr(source_file, 1, 4) AS INTEGER) AS file_year,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN reason = 'jump' THEN copies ELSE 0 END) AS BIGINT) AS jump,
       CAST(sum(CASE WHEN reason = 'void_odds' THEN copies ELSE 0 END) AS BIGINT) AS void_odds,
       CAST(sum(CASE WHEN reason = 'no_finish' THEN copies ELSE 0 END) AS BIGINT) AS no_finish,
       CAST(sum(CASE WHEN reason = 'bad_date' THEN copies ELSE 0 END) AS BIGINT) AS bad_date,
       CAST(sum(CASE WHEN reason IS NULL THEN copies - 1 ELSE 0 END) AS BIGINT) AS repeated,
       CAST(count(CASE WHEN reason IS NULL THEN 1 END) AS BIGINT) AS kept
FROM groups GROUP BY 1
