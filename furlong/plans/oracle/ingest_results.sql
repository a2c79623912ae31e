WITH {{clean_runs}}
SELECT race_id, horse, horse_no, race_date, finish, odds, weight_carried, final_3f, going, surface, distance,
       jockey, race_class, meeting, sex, age, year
FROM clean_runs
