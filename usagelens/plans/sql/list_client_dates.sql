-- Client-days with data between 2025-12-01 and 2026-01-31.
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
)
SELECT client, event_date FROM v WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2026-01-31'
UNION
SELECT client, event_date FROM lf WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2026-01-31'
