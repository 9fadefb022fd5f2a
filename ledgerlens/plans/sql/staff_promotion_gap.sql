WITH g AS (
  SELECT CASE WHEN YearsSinceLastPromotion <= 0 THEN '0' WHEN YearsSinceLastPromotion <= 2 THEN '1-2'
              WHEN YearsSinceLastPromotion <= 5 THEN '3-5' WHEN YearsSinceLastPromotion <= 10 THEN '6-10'
              WHEN YearsSinceLastPromotion > 10 THEN '11+' END AS promotion_gap,
         count(*) AS total, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count
  FROM staff_records GROUP BY 1
)
SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct FROM g
