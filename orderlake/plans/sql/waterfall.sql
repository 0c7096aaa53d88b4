-- over: layers, lines
SELECT year, 'Gross Sales' AS category, CAST(sum(gross_sales) AS DECIMAL(22,2)) AS value FROM lines WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT year, 'Discounts', CAST(-sum(discount_amount) AS DECIMAL(22,2)) FROM lines WHERE year IS NOT NULL GROUP BY year
