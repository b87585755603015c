-- Client-days with landed files waiting, and what the history holds for them.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client, p[len(p) - 1] AS date_str,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM parts
), v AS (
  SELECT * FROM ev WHERE event_date IS NOT NULL
), lparts AS (
  SELECT file_path, string_split(file_path, '/') AS p FROM landing_files
), lf AS (
  SELECT file_path, p[len(p) - 2] AS client,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM lparts
), lv AS (SELECT * FROM lf WHERE event_date IS NOT NULL)
SELECT lv.client, lv.event_date, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE lv.file_path IN (SELECT file_path FROM click_events)) AS redelivered_files,
       COALESCE(MAX(h.n), 0) AS history_rows,
       lv.event_date < DATE '2026-02-01' AS due
FROM lv LEFT JOIN (SELECT client, event_date, COUNT(*) AS n FROM v GROUP BY client, event_date) h
  ON h.client = lv.client AND h.event_date = lv.event_date
GROUP BY lv.client, lv.event_date
