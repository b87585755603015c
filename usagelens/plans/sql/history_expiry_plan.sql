-- Client-days that a rewrite of the history on 2026-02-01 would drop or keep.
WITH parts AS (
  SELECT *, string_split(file_path, '/') AS p FROM click_events
), ev AS (
  SELECT *, p[len(p) - 2] AS client,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[len(p) - 1], '%Y-%m-%d') AS DATE) END AS event_date
  FROM parts
), v AS (
  SELECT * FROM ev WHERE event_date IS NOT NULL
)
SELECT client, event_date, CASE WHEN event_date < DATE '2026-02-01' - 365 THEN 'drop' ELSE 'keep' END AS action,
       COUNT(*) AS rows
FROM v GROUP BY client, event_date
