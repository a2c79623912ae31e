WITH {{labelled}}
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY method ORDER BY score DESC, race_id ASC, horse_no ASC) AS rank FROM labelled
)
SELECT method, CAST(rank AS INTEGER) AS rank, race_id, horse_no, horse, score, label FROM ranked WHERE rank <= 10
