-- Each event once per window that holds its day.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client, p[len(p) - 1] AS date_str,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM parts
), v AS (
  SELECT * FROM ev WHERE event_date IS NOT NULL
), w(window_days) AS (VALUES (1), (3), (7), (14), (30), (90), (180), (365))
SELECT event_id, file_path, client, event_date, CAST(window_days AS INTEGER) AS window_days,
       CAST(DATE '2026-02-01' - window_days AS DATE) AS window_start
FROM v JOIN w ON event_date >= DATE '2026-02-01' - window_days AND event_date < DATE '2026-02-01'
