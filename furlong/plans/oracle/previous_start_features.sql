WITH {{history}}
SELECT race_id, horse, race_date, last_finish_order, has_prev_race_data, last_final_3f, has_last_final_3f,
       last_race_date, days_since_last_race, interval_category, is_debut, last_class
FROM history
