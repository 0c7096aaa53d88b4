WITH v AS (
  SELECT "Order_Item_Id",
    TRY_CAST("Order_Item_Total" AS DECIMAL(20,6)) AS t, TRY_CAST("Order_Item_Product_Price" AS DECIMAL(20,6)) AS p,
    TRY_CAST("Order_Item_Quantity" AS DECIMAL(20,6)) AS q, TRY_CAST("Order_Item_Discount" AS DECIMAL(20,6)) AS d
  FROM order_lines_raw
  WHERE regexp_full_match("Order_Item_Total", '-?\d+(\.\d+)?') AND regexp_full_match("Order_Item_Product_Price", '-?\d+(\.\d+)?')
    AND regexp_full_match("Order_Item_Quantity", '-?\d+(\.\d+)?') AND regexp_full_match("Order_Item_Discount", '-?\d+(\.\d+)?')
)
SELECT "Order_Item_Id", CAST(round(t, 2) AS DECIMAL(20,2)) AS reported_net, CAST(round(p * q - d, 2) AS DECIMAL(20,2)) AS recomputed_net,
  CAST(round(t, 2) AS DECIMAL(20,2)) <> CAST(round(p * q - d, 2) AS DECIMAL(20,2)) AS differs
FROM v
