parsed_pages AS (
  SELECT page_id, race_id, fetched_at, status, html,
    list_filter(
      list_transform(
        list_slice(regexp_extract_all(regexp_extract(html, '(?s)<table[^>]*class="[^"]*\brace_table_01\b[^"]*"[^>]*>(.*?)</table>', 1),
                                      '(?s)<tr(?:\s[^>]*)?>(.*?)</tr>', 1), 2, 1000000),
        lambda r: regexp_extract_all(r, '(?s)<td(?:\s[^>]*)?>(.*?)</td>', 1)),
      lambda c: len(c) >= 13) AS kept,
    regexp_extract(html, '(?s)<div[^>]*class="[^"]*\brace_head_info\b[^"]*"[^>]*>.*?<p(?:\s[^>]*)?>(.*?)</p>', 1) AS head_p
  FROM result_pages
  WHERE status = 200 AND html IS NOT NULL
),
page_cells AS (
  SELECT page_id, TRY_CAST(trim(race_id) AS BIGINT) AS race_id, fetched_at,
    CASE WHEN regexp_full_match(trim(head_p), '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日')
         THEN CAST(try_strptime(trim(head_p), '%Y年%m月%d日') AS DATE) END AS race_date,
    unnest(kept) AS cells, generate_subscripts(kept, 1) AS position
  FROM parsed_pages
),
page_rows AS (
  SELECT page_id, race_id, CAST(position AS INTEGER) AS position, race_date,
    COALESCE(TRY_CAST(trim(regexp_replace(cells[1], '<[^>]*>', '', 'g')) AS INTEGER), 99) AS finish,
    TRY_CAST(trim(regexp_replace(cells[2], '<[^>]*>', '', 'g')) AS INTEGER) AS bracket,
    TRY_CAST(trim(regexp_replace(cells[3], '<[^>]*>', '', 'g')) AS INTEGER) AS horse_no,
    NULLIF(regexp_extract(cells[4], 'horse/([0-9]+)', 1), '') AS horse_id,
    TRY_CAST(trim(regexp_replace(cells[13], '<[^>]*>', '', 'g')) AS DOUBLE) AS odds,
    fetched_at
  FROM page_cells
),
latest_fetch AS (
  SELECT race_id, max({'f': fetched_at, 'p': page_id}).p AS page_id
  FROM result_pages WHERE status = 200 GROUP BY race_id
),
latest_rows AS (
  SELECT r.* FROM page_rows r JOIN latest_fetch l ON r.page_id = l.page_id
),
