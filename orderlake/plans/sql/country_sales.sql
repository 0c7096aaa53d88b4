-- over: layers, lines
SELECT market, order_country, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales, count(*) AS total_order_items
FROM lines GROUP BY ALL
