-- Clicks of one user with no pause of more than 30 minutes between them.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client FROM parts
  WHERE regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(p[len(p) - 1], '%Y-%m-%d') IS NOT NULL
    AND user_id IS NOT NULL AND event_ts IS NOT NULL
), marked AS (
  SELECT *, COALESCE(event_ts - LAG(event_ts) OVER w > INTERVAL 30 MINUTE, TRUE) AS opens
  FROM ev WINDOW w AS (PARTITION BY client, account_id, user_id ORDER BY event_ts)
), numbered AS (
  SELECT *, SUM(opens::INT) OVER (
    PARTITION BY client, account_id, user_id ORDER BY event_ts, opens DESC ROWS UNBOUNDED PRECEDING) AS nth
  FROM marked
)
SELECT client, account_id, user_id, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end,
       COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT module) AS modules
FROM numbered GROUP BY client, account_id, user_id, nth
