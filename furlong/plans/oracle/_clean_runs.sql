raw_distinct AS (
  SELECT DISTINCT race_id, horse, horse_no, race_date, finish, odds, weight_carried, final_3f, going, surface,
         distance, jockey, race_class, meeting, sex, age, source_file
  FROM result_rows
),
clean_runs AS (
  SELECT
    TRY_CAST(trim(race_id) AS BIGINT) AS race_id,
    horse,
    TRY_CAST(trim(horse_no) AS INTEGER) AS horse_no,
    {{jp_date}} AS race_date,
    TRY_CAST(translate(finish, '０１２３４５６７８９', '0123456789') AS INTEGER) AS finish,
    CASE WHEN isfinite(TRY_CAST(trim(odds) AS DOUBLE)) THEN TRY_CAST(trim(odds) AS DOUBLE) END AS odds,
    CASE WHEN isfinite(TRY_CAST(trim(weight_carried) AS DOUBLE)) THEN TRY_CAST(trim(weight_carried) AS DOUBLE) END AS weight_carried,
    CASE WHEN isfinite(TRY_CAST(trim(final_3f) AS DOUBLE)) THEN TRY_CAST(trim(final_3f) AS DOUBLE) END AS final_3f,
    going, surface,
    TRY_CAST(trim(distance) AS INTEGER) AS distance,
    jockey, race_class, meeting, sex,
    TRY_CAST(trim(age) AS INTEGER) AS age,
    CAST(year({{jp_date}}) AS INTEGER) AS year,
    source_file
  FROM raw_distinct
  WHERE surface IS DISTINCT FROM '障'
    AND odds IS DISTINCT FROM '---'
    AND finish IS NOT NULL
    AND regexp_full_match(translate(finish, '０１２３４５６７８９', '0123456789'), '[0-9]+')
    AND {{jp_date}} IS NOT NULL
),
