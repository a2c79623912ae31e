SELECT method, race_id, CAST(rank AS INTEGER) AS rank, horse_no, horse, score FROM (
  SELECT *, row_number() OVER (PARTITION BY method, race_id ORDER BY score DESC, horse_no ASC, horse ASC) AS rank
  FROM runner_scores
) WHERE rank <= 3
