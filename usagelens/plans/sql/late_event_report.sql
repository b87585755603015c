-- Event times before or after their UTC folder day.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client, p[len(p) - 1] AS date_str,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM parts
), v AS (
  SELECT * FROM ev WHERE event_date IS NOT NULL
), m AS (
  SELECT *, make_timestamptz(year(event_date), month(event_date), day(event_date), 0, 0, 0, 'UTC') AS day_start
  FROM v
)
SELECT client, event_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE event_ts IS NULL) AS null_ts,
       COUNT(*) FILTER (WHERE event_ts < day_start) AS late,
       COUNT(*) FILTER (WHERE event_ts >= day_start + INTERVAL 1 DAY) AS ahead,
       MAX(epoch_us(day_start) - epoch_us(event_ts)) FILTER (WHERE event_ts < day_start) / 3600000000.0 AS max_late_hours
FROM m GROUP BY client, event_date
