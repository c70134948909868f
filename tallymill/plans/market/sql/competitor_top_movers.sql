WITH weekly AS (
  SELECT week_ending, vendor_source, category, competitor, sum(cents) AS cents
  FROM clean_reports WHERE gmv IS NOT NULL GROUP BY ALL
), moves AS (
  SELECT now.* REPLACE (now.cents - earlier.cents AS cents)
  FROM weekly AS now JOIN weekly AS earlier USING (vendor_source, category, competitor)
  WHERE earlier.week_ending = now.week_ending - 7 AND now.cents <> earlier.cents
)
SELECT
  week_ending, vendor_source, category, if(cents > 0, 'up', 'down') AS direction,
  row_number() OVER (
    PARTITION BY week_ending, vendor_source, category, cents > 0
    ORDER BY abs(cents) DESC, competitor
  )::INT AS mover_rank,
  competitor, cents / 100 AS gmv_change
FROM moves
QUALIFY mover_rank <= 3
