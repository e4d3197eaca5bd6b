-- Per sale day: rows, rows a day or more behind the latest earlier-arrived sale day, worst lag.
WITH r AS (
  SELECT id, CAST(created_at AS DATE) AS sale_day,
         max(CAST(created_at AS DATE)) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_day
  FROM card_transaction WHERE id IS NOT NULL AND created_at IS NOT NULL
), d AS (SELECT sale_day, date_diff('day', sale_day, before_day) AS days FROM r)
SELECT sale_day, COUNT(*) AS rows,
       SUM(CASE WHEN days >= 1 THEN 1 ELSE 0 END) AS late_rows,
       coalesce(max(CASE WHEN days >= 1 THEN days END), 0) AS max_days_late
FROM d GROUP BY 1
