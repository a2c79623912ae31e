WITH {{clean_runs}}
batch AS (SELECT * FROM clean_runs WHERE source_file IN ('2024.csv', '2025.csv')),
existing AS (SELECT * FROM clean_runs WHERE source_file NOT IN ('2024.csv', '2025.csv'))
SELECT race_id, horse, horse_no, race_date, finish, odds, weight_carried, final_3f, going, surface, distance,
       jockey, race_class, meeting, sex, age, year
FROM batch
UNION ALL
SELECT race_id, horse, horse_no, race_date, finish, odds, weight_carried, final_3f, going, surface, distance,
       jockey, race_class, meeting, sex, age, year
FROM existing WHERE race_id NOT IN (SELECT race_id FROM batch WHERE race_id IS NOT NULL)
