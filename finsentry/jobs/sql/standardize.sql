WITH s AS (
  SELECT avg(Amount) AS ma, coalesce(nullif(stddev_pop(Amount), 0), 1) AS sa,
         avg(Time) AS mt, coalesce(nullif(stddev_pop(Time), 0), 1) AS st
  FROM cards
)
SELECT row_id, (Time - s.mt) / s.st AS Time, (Amount - s.ma) / s.sa AS Amount
FROM cards, s
