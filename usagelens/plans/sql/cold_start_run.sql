-- A cold start reports the three metrics over the rebuilt year.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client, p[len(p) - 1] AS date_str,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM parts
), v AS (
  SELECT * FROM ev WHERE event_date IS NOT NULL
), w(window_days) AS (
  VALUES (1), (3), (7), (14), (30), (90), (180), (365)
), inw AS (
  SELECT v.*, window_days FROM v JOIN w
    ON v.event_date >= DATE '2026-02-01' - window_days AND v.event_date < DATE '2026-02-01'
)
SELECT client, CAST(window_days AS INTEGER) AS window_days, 'activities' AS metric, account_id, user_id, module,
       COUNT(DISTINCT activity) AS value
FROM inw GROUP BY client, window_days, account_id, user_id, module
UNION ALL
SELECT client, CAST(window_days AS INTEGER), 'modules', account_id, user_id, CAST(NULL AS VARCHAR), COUNT(DISTINCT module)
FROM inw GROUP BY client, window_days, account_id, user_id
UNION ALL
SELECT client, CAST(window_days AS INTEGER), 'uniques', account_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), COUNT(DISTINCT user_id)
FROM inw GROUP BY client, window_days, account_id
