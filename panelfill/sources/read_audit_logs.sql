WITH lines AS (
  SELECT log_id, file_name, list_filter(string_split_regex(content, '\r?\n'), lambda l: trim(l) <> '') AS ls
  FROM run_logs),
typed AS (
  SELECT *, CASE WHEN len(ls) = 0 OR (len(ls) = 1 AND trim(ls[1]) = '""') THEN 'empty'
                 WHEN trim(ls[1]) = ',0,1,2' THEN 'indexed'
                 WHEN trim(ls[1]) = ',0' THEN 'vertical' ELSE 'headerless' END AS layout
  FROM lines),
cells AS (
  SELECT log_id, file_name, i AS position, string_split(ls[i], ',') AS p, 'h' AS k
  FROM typed, range(1, len(ls) + 1) r(i) WHERE layout = 'headerless'
  UNION ALL
  SELECT log_id, file_name, i - 1, string_split(ls[i], ','), 'i'
  FROM typed, range(2, len(ls) + 1) r(i) WHERE layout = 'indexed'
  UNION ALL
  SELECT log_id, file_name, i + 1,
         [regexp_extract(ls[4 * i + 2], '^[^,]*,(.*)$', 1), regexp_extract(ls[4 * i + 3], '^[^,]*,(.*)$', 1),
          regexp_extract(ls[4 * i + 4], '^[^,]*,(.*)$', 1)], 'v'
  FROM typed, range(0, len(ls) // 4) r(i) WHERE layout = 'vertical')
SELECT log_id, CAST(position AS INTEGER) AS position, file_name,
       CAST(regexp_extract(file_name, 'imputed_values_([0-9]+)_', 1) AS INTEGER) AS year,
       strptime(regexp_extract(file_name, '_([0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2})\.csv', 1),
                '%d_%m_%Y_%H_%M_%S') AS run_ts,
       CASE k WHEN 'i' THEN p[2] ELSE p[1] END AS entity_id,
       CASE k WHEN 'i' THEN p[3] ELSE p[2] END AS indicator,
       TRY_CAST(trim(CASE k WHEN 'i' THEN p[4] ELSE p[3] END) AS BIGINT) AS value
FROM cells
