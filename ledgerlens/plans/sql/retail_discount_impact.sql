WITH tiers(tier_order, discount_tier, lo, hi) AS (
  VALUES (1, '0–10%', -1.0, 0.10), (2, '10–20%', 0.10, 0.20), (3, '20–30%', 0.20, 0.30),
         (4, '30–40%', 0.30, 0.40), (5, '40–50%', 0.40, 0.50), (6, '50%+', 0.50, 1.0)
), j AS (
  SELECT t.tier_order, t.discount_tier, CAST(sum(l.profit) * 10000 AS HUGEINT) AS n, count(l.profit) AS c
  FROM tiers t LEFT JOIN store_order_lines l
    ON l.discount > t.lo AND l.discount <= t.hi AND l.discount >= 0
  GROUP BY 1, 2
)
SELECT CAST(tier_order AS INTEGER) AS tier_order, discount_tier,
       CASE WHEN c <> 0 THEN sign(n) * ((200 * abs(n) + 10000 * c) // (20000 * c)) / 100 END AS avg_profit
FROM j ORDER BY tier_order
