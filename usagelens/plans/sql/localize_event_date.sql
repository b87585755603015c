-- Each event's calendar day in its client's zone (UTC when unknown).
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
SELECT v.event_id, v.file_path, v.client, COALESCE(z.time_zone, 'UTC') AS time_zone,
       CAST(timezone(COALESCE(z.time_zone, 'UTC'), v.event_ts) AS DATE) AS local_date
FROM v LEFT JOIN client_zones z ON z.client = v.client
