WITH {{history}}
f AS (SELECT finish AS value, count(*) AS runs FROM history GROUP BY finish ORDER BY runs DESC, value ASC LIMIT 10),
l AS (SELECT last_finish_order AS value, count(*) AS runs FROM history GROUP BY last_finish_order)
SELECT 'finish' AS column_name, value, CAST(runs AS BIGINT) AS runs FROM f
UNION ALL
SELECT 'last_finish_order' AS column_name, value, CAST(runs AS BIGINT) AS runs FROM l
