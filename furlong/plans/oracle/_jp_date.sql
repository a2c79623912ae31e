CAST(try_strptime(
  regexp_extract(translate(race_date, '０１２３４５６７８９', '0123456789'), '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 1) || '-' ||
  regexp_extract(translate(race_date, '０１２３４５６７８９', '0123456789'), '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 2) || '-' ||
  regexp_extract(translate(race_date, '０１２３４５６７８９', '0123456789'), '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 3),
  '%Y-%m-%d') AS DATE)
