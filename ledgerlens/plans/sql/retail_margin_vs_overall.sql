WITH c AS (
  SELECT category, CAST(sum(sales) * 10000 AS HUGEINT) AS d, CAST(sum(profit) * 10000 AS HUGEINT) AS n
  FROM store_order_lines GROUP BY category
), o AS (
  SELECT CAST(sum(sales) * 10000 AS HUGEINT) AS d, CAST(sum(profit) * 10000 AS HUGEINT) AS n
  FROM store_order_lines
)
SELECT c.category,
       CASE WHEN c.d <> 0 THEN sign(c.n) * sign(c.d) * ((20000 * abs(c.n) + abs(c.d)) // (2 * abs(c.d))) / 100 END AS profit_margin,
       CASE WHEN o.d <> 0 THEN sign(o.n) * sign(o.d) * ((20000 * abs(o.n) + abs(o.d)) // (2 * abs(o.d))) / 100 END AS overall_margin,
       coalesce(c.d <> 0 AND sign(c.n) * sign(c.d) > 0, false) AS is_positive
FROM c, o
