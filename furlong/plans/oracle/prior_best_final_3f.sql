WITH {{history}}
SELECT race_id, horse, race_date, best_final_3f FROM history
