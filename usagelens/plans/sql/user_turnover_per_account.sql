-- Users each account kept, gained and lost between the N days before 2026-02-01 and the N days before those.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM parts
), v AS (
  SELECT * FROM ev WHERE event_date IS NOT NULL
), w(n) AS (
  VALUES (1), (3), (7), (14), (30), (90), (180)
), u AS (
  SELECT client, n, account_id, user_id, bool_or(event_date >= DATE '2026-02-01' - n) AS now,
         bool_or(event_date < DATE '2026-02-01' - n) AS before
  FROM v JOIN w ON event_date >= DATE '2026-02-01' - 2 * n AND event_date < DATE '2026-02-01'
  GROUP BY client, n, account_id, user_id
)
SELECT client, CAST(n AS INTEGER) AS window_days, account_id, COUNT(user_id) FILTER (WHERE now AND before) AS kept_users,
       COUNT(user_id) FILTER (WHERE now AND NOT before) AS gained_users,
       COUNT(user_id) FILTER (WHERE before AND NOT now) AS lost_users
FROM u GROUP BY client, n, account_id
