-- Every stored event of the year before 2026-02-01.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client, p[len(p) - 1] AS date_str,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM parts
), v AS (
  SELECT * FROM ev WHERE event_date IS NOT NULL
)
SELECT client, event_date, event_id, account_id, user_id, module, activity, event_ts, file_path FROM v WHERE event_date >= DATE '2026-02-01' - 365 AND event_date < DATE '2026-02-01'
