WITH {{history}}
levels AS (
  SELECT *,
    CASE race_class WHEN '新馬' THEN 1 WHEN '未勝利' THEN 1 WHEN '1勝クラス' THEN 2 WHEN '2勝クラス' THEN 3
      WHEN '3勝クラス' THEN 4 WHEN 'オープン' THEN 5 WHEN 'G3' THEN 6 WHEN 'G2' THEN 7 WHEN 'G1' THEN 8 END AS class_level,
    CASE last_class WHEN '新馬' THEN 1 WHEN '未勝利' THEN 1 WHEN '1勝クラス' THEN 2 WHEN '2勝クラス' THEN 3
      WHEN '3勝クラス' THEN 4 WHEN 'オープン' THEN 5 WHEN 'G3' THEN 6 WHEN 'G2' THEN 7 WHEN 'G1' THEN 8 END AS last_class_level
  FROM history
)
SELECT race_id, horse, race_date, race_class, last_class, CAST(class_level AS INTEGER) AS class_level,
       CAST(last_class_level AS INTEGER) AS last_class_level,
       CAST(class_level - last_class_level AS INTEGER) AS class_change,
       CASE WHEN class_level > last_class_level THEN 'up' WHEN class_level = last_class_level THEN 'same'
            WHEN class_level < last_class_level THEN 'down' END AS class_move
FROM levels
