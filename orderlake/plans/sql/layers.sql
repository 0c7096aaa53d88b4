-- Silver and gold layers over order_lines_raw, as plain DuckDB SQL: the reference definition
-- that the Spark jobs are tested against. Query files continue this WITH list.
WITH
dedup AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY "Order_Item_Id"
      ORDER BY "order_date" DESC NULLS FIRST, "Type" ASC NULLS LAST, "Days_for_shipping_real" ASC NULLS LAST, "Days_for_shipment_scheduled" ASC NULLS LAST, "Benefit_per_order" ASC NULLS LAST, "Sales_per_customer" ASC NULLS LAST, "Delivery_Status" ASC NULLS LAST, "Late_delivery_risk" ASC NULLS LAST, "Category_Id" ASC NULLS LAST, "Category_Name" ASC NULLS LAST, "Customer_City" ASC NULLS LAST, "Customer_Country" ASC NULLS LAST, "Customer_Email" ASC NULLS LAST, "Customer_Fname" ASC NULLS LAST, "Customer_Id" ASC NULLS LAST, "Customer_Lname" ASC NULLS LAST, "Customer_Password" ASC NULLS LAST, "Customer_Segment" ASC NULLS LAST, "Customer_State" ASC NULLS LAST, "Customer_Street" ASC NULLS LAST, "Customer_Zipcode" ASC NULLS LAST, "Department_Id" ASC NULLS LAST, "Department_Name" ASC NULLS LAST, "Latitude" ASC NULLS LAST, "Longitude" ASC NULLS LAST, "Market" ASC NULLS LAST, "Order_City" ASC NULLS LAST, "Order_Country" ASC NULLS LAST, "Order_Customer_Id" ASC NULLS LAST, "Order_Id" ASC NULLS LAST, "Order_Item_Cardprod_Id" ASC NULLS LAST, "Order_Item_Discount" ASC NULLS LAST, "Order_Item_Discount_Rate" ASC NULLS LAST, "Order_Item_Product_Price" ASC NULLS LAST, "Order_Item_Profit_Ratio" ASC NULLS LAST, "Order_Item_Quantity" ASC NULLS LAST, "Sales" ASC NULLS LAST, "Order_Item_Total" ASC NULLS LAST, "Order_Profit_Per_Order" ASC NULLS LAST, "Order_Region" ASC NULLS LAST, "Order_State" ASC NULLS LAST, "Order_Status" ASC NULLS LAST, "Order_Zipcode" ASC NULLS LAST, "Product_Card_Id" ASC NULLS LAST, "Product_Category_Id" ASC NULLS LAST, "Product_Description" ASC NULLS LAST, "Product_Image" ASC NULLS LAST, "Product_Name" ASC NULLS LAST, "Product_Price" ASC NULLS LAST, "Product_Status" ASC NULLS LAST, "shipping_date" ASC NULLS LAST, "Shipping_Mode" ASC NULLS LAST
    ) AS _rank
    FROM order_lines_raw
  ) WHERE _rank = 1
),
typed AS (
  SELECT
    CASE WHEN regexp_full_match("Order_Item_Id", '-?\d+') THEN TRY_CAST("Order_Item_Id" AS BIGINT) END AS order_item_id,
    CASE WHEN regexp_full_match("Order_Id", '-?\d+') THEN TRY_CAST("Order_Id" AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match("Order_Customer_Id", '-?\d+') THEN TRY_CAST("Order_Customer_Id" AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match("Product_Card_Id", '-?\d+') THEN TRY_CAST("Product_Card_Id" AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match("Category_Id", '-?\d+') THEN TRY_CAST("Category_Id" AS BIGINT) END AS category_id,
    CASE WHEN regexp_full_match("Department_Id", '-?\d+') THEN TRY_CAST("Department_Id" AS BIGINT) END AS department_id,
    CAST(try_strptime(NULLIF(regexp_extract("order_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') AS DATE) AS order_date,
    CAST(try_strptime(NULLIF(regexp_extract("shipping_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') AS DATE) AS shipping_date,
    CASE WHEN regexp_full_match("Sales", '-?\d+(\.\d+)?') THEN TRY_CAST("Sales" AS DECIMAL(12,2)) END AS gross_sales,
    CASE WHEN regexp_full_match("Order_Item_Discount", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Discount" AS DECIMAL(12,2)) END AS discount_amount,
    CASE WHEN regexp_full_match("Order_Item_Total", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Total" AS DECIMAL(12,2)) END AS net_sales,
    CASE WHEN regexp_full_match("Order_Item_Quantity", '\d+') THEN TRY_CAST("Order_Item_Quantity" AS INTEGER) END AS order_quantity,
    CASE WHEN regexp_full_match("Order_Item_Product_Price", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Product_Price" AS DECIMAL(12,2)) END AS product_price,
    CASE WHEN regexp_full_match("Order_Item_Discount_Rate", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Discount_Rate" AS DECIMAL(5,4)) END AS discount_rate,
    CASE WHEN regexp_full_match("Order_Profit_Per_Order", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Profit_Per_Order" AS DECIMAL(12,2)) END AS profit_per_order,
    CASE WHEN regexp_full_match("Days_for_shipping_real", '\d+') THEN TRY_CAST("Days_for_shipping_real" AS INTEGER) END AS days_shipping_actual,
    CASE WHEN regexp_full_match("Days_for_shipment_scheduled", '\d+') THEN TRY_CAST("Days_for_shipment_scheduled" AS INTEGER) END AS days_shipping_scheduled,
    CASE WHEN regexp_full_match("Late_delivery_risk", '-?\d+') THEN TRY_CAST("Late_delivery_risk" AS INTEGER) END AS late_delivery_risk_flag,
    trim(array_to_string(list_transform(regexp_extract_all("Delivery_Status", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')) AS delivery_status,
    trim(array_to_string(list_transform(regexp_extract_all("Shipping_Mode", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')) AS shipping_mode,
    trim(upper("Order_Status")) AS order_status,
    trim(array_to_string(list_transform(regexp_extract_all("Customer_Segment", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')) AS customer_segment,
    trim(array_to_string(list_transform(regexp_extract_all("Product_Name", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')) AS product_name,
    trim("Category_Name") AS category_name,
    trim("Department_Name") AS department_name,
    trim(array_to_string(list_transform(regexp_extract_all("Market", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')) AS market,
    trim(array_to_string(list_transform(regexp_extract_all("Order_Region", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')) AS order_region,
    trim("Order_Country") AS order_country,
    trim("Order_State") AS order_state,
    trim("Order_City") AS order_city,
    trim(array_to_string(list_transform(regexp_extract_all("Customer_Fname", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')) AS customer_fname,
    trim(array_to_string(list_transform(regexp_extract_all("Customer_Lname", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')) AS customer_lname,
    trim("Customer_City") AS customer_city,
    trim("Customer_State") AS customer_state,
    trim("Customer_Country") AS customer_country
  FROM dedup
),
flagged AS (
  SELECT *,
    COALESCE(order_quantity < 0 OR net_sales < 0 OR order_status IN ('CANCELED', 'SUSPECTED_FRAUD'), FALSE) AS is_return_or_cancellation
  FROM typed
),
silver AS (
  SELECT *,
    days_shipping_actual - days_shipping_scheduled AS shipping_delay_days,
    COALESCE(days_shipping_actual > days_shipping_scheduled, FALSE) AS is_late_delivery
  FROM flagged
  WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
),
quarantine AS (
  SELECT * FROM flagged WHERE order_date IS NULL OR shipping_date IS NULL
),
dim_date AS (
  SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(d AS DATE) AS full_date,
    CAST(isodow(d) AS INTEGER) AS day_of_week,
    strftime(d, '%A') AS day_name,
    CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(week(d) AS INTEGER) AS week_of_year,
    CAST(month(d) AS INTEGER) AS month_num,
    strftime(d, '%B') AS month_name,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(year(d) AS INTEGER) AS year,
    isodow(d) >= 6 AS is_weekend
  FROM (
    SELECT unnest(generate_series(
      make_date(CAST(year(least(min(order_date), min(shipping_date))) AS BIGINT), 1, 1),
      make_date(CAST(year(greatest(max(order_date), max(shipping_date))) AS BIGINT), 12, 31),
      INTERVAL 1 DAY)) AS d
    FROM silver
  )
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS LAST) AS BIGINT) AS customer_key, *
  FROM (
    SELECT customer_id, customer_fname, customer_lname, customer_segment, customer_city, customer_state, customer_country
    FROM (
      SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_fname ASC NULLS LAST,
        customer_lname ASC NULLS LAST, customer_segment ASC NULLS LAST, customer_city ASC NULLS LAST,
        customer_state ASC NULLS LAST, customer_country ASC NULLS LAST) AS _r
      FROM silver
    ) WHERE _r = 1
  )
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id NULLS LAST) AS BIGINT) AS product_key, *
  FROM (
    SELECT product_id, product_name, category_id, category_name, department_id, department_name, product_price
    FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_price ASC NULLS LAST,
        product_name ASC NULLS LAST, category_id ASC NULLS LAST, category_name ASC NULLS LAST,
        department_id ASC NULLS LAST, department_name ASC NULLS LAST) AS _r
      FROM silver
    ) WHERE _r = 1
  )
),
dim_geography AS (
  SELECT CAST(row_number() OVER (ORDER BY order_city NULLS LAST, order_state NULLS LAST, order_country NULLS LAST,
    order_region NULLS LAST, market NULLS LAST) AS BIGINT) AS geography_key, *
  FROM (SELECT DISTINCT order_city, order_state, order_country, order_region, market FROM silver)
),
dim_shipping_mode AS (
  SELECT CAST(row_number() OVER (ORDER BY shipping_mode NULLS LAST) AS BIGINT) AS shipping_mode_key, shipping_mode
  FROM (SELECT DISTINCT shipping_mode FROM silver)
),
fact AS (
  SELECT
    s.order_item_id, s.order_id, c.customer_key, p.product_key, g.geography_key, m.shipping_mode_key,
    CAST(strftime(s.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
    CAST(strftime(s.shipping_date, '%Y%m%d') AS INTEGER) AS shipping_date_key,
    s.gross_sales, s.discount_amount, s.net_sales, s.order_quantity, s.discount_rate, s.profit_per_order,
    s.days_shipping_actual, s.days_shipping_scheduled, s.shipping_delay_days, s.is_late_delivery,
    s.is_return_or_cancellation, s.delivery_status, s.order_status
  FROM silver s
  LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
  LEFT JOIN dim_product p ON s.product_id = p.product_id
  LEFT JOIN dim_geography g ON s.order_city = g.order_city AND s.order_state = g.order_state
    AND s.order_country = g.order_country AND s.order_region = g.order_region AND s.market = g.market
  LEFT JOIN dim_shipping_mode m ON s.shipping_mode = m.shipping_mode
)
