-- Repeated rows and re-delivered event ids per client-day.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client, p[len(p) - 1] AS date_str,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM parts
), v AS (
  SELECT * FROM ev WHERE event_date IS NOT NULL
), d AS (
  SELECT client, event_date, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT event_id, file_path, account_id, user_id, module, activity, event_ts, page, device, tags, client, event_date FROM v) GROUP BY client, event_date
), r AS (
  SELECT client, event_date, COUNT(*) AS redelivered_events FROM (
    SELECT client, event_date, event_id FROM v GROUP BY client, event_date, event_id
    HAVING COUNT(DISTINCT file_path) >= 2) GROUP BY client, event_date
)
SELECT a.client, a.event_date, a.rows, a.distinct_events, a.rows - d.distinct_rows AS repeated_rows,
       COALESCE(r.redelivered_events, 0) AS redelivered_events
FROM (SELECT client, event_date, COUNT(*) AS rows, COUNT(DISTINCT event_id) AS distinct_events
      FROM v GROUP BY client, event_date) a
JOIN d USING (client, event_date)
LEFT JOIN r USING (client, event_date)
