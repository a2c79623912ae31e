SELECT race_id, horse, source_file, CAST(count(*) AS BIGINT) AS copies
FROM result_rows
GROUP BY race_id, horse, horse_no, race_date, finish, odds, weight_carried, final_3f, going, surface,
         distance, jockey, race_class, meeting, sex, age, source_file
HAVING count(*) > 1
