-- Current version per item id over the bulk export (batch 0) and every delivered batch.
WITH
versions AS (
  SELECT * EXCLUDE (batch_id, received_at, source_file, _vrank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY "Order_Item_Id"
      ORDER BY batch_id DESC NULLS LAST, received_at DESC NULLS LAST, "order_date" DESC NULLS FIRST, "Type" ASC NULLS LAST, "Days_for_shipping_real" ASC NULLS LAST, "Days_for_shipment_scheduled" ASC NULLS LAST, "Benefit_per_order" ASC NULLS LAST, "Sales_per_customer" ASC NULLS LAST, "Delivery_Status" ASC NULLS LAST, "Late_delivery_risk" ASC NULLS LAST, "Category_Id" ASC NULLS LAST, "Category_Name" ASC NULLS LAST, "Customer_City" ASC NULLS LAST, "Customer_Country" ASC NULLS LAST, "Customer_Email" ASC NULLS LAST, "Customer_Fname" ASC NULLS LAST, "Customer_Id" ASC NULLS LAST, "Customer_Lname" ASC NULLS LAST, "Customer_Password" ASC NULLS LAST, "Customer_Segment" ASC NULLS LAST, "Customer_State" ASC NULLS LAST, "Customer_Street" ASC NULLS LAST, "Customer_Zipcode" ASC NULLS LAST, "Department_Id" ASC NULLS LAST, "Department_Name" ASC NULLS LAST, "Latitude" ASC NULLS LAST, "Longitude" ASC NULLS LAST, "Market" ASC NULLS LAST, "Order_City" ASC NULLS LAST, "Order_Country" ASC NULLS LAST, "Order_Customer_Id" ASC NULLS LAST, "Order_Id" ASC NULLS LAST, "Order_Item_Cardprod_Id" ASC NULLS LAST, "Order_Item_Discount" ASC NULLS LAST, "Order_Item_Discount_Rate" ASC NULLS LAST, "Order_Item_Product_Price" ASC NULLS LAST, "Order_Item_Profit_Ratio" ASC NULLS LAST, "Order_Item_Quantity" ASC NULLS LAST, "Sales" ASC NULLS LAST, "Order_Item_Total" ASC NULLS LAST, "Order_Profit_Per_Order" ASC NULLS LAST, "Order_Region" ASC NULLS LAST, "Order_State" ASC NULLS LAST, "Order_Status" ASC NULLS LAST, "Order_Zipcode" ASC NULLS LAST, "Product_Card_Id" ASC NULLS LAST, "Product_Category_Id" ASC NULLS LAST, "Product_Description" ASC NULLS LAST, "Product_Image" ASC NULLS LAST, "Product_Name" ASC NULLS LAST, "Product_Price" ASC NULLS LAST, "Product_Status" ASC NULLS LAST, "shipping_date" ASC NULLS LAST, "Shipping_Mode" ASC NULLS LAST
    ) AS _vrank
    FROM (
      SELECT *, CAST(0 AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, CAST(NULL AS VARCHAR) AS source_file FROM order_lines_raw
      UNION ALL BY NAME
      SELECT * FROM order_line_batches
    )
  ) WHERE _vrank = 1
),
