-- over: layers
SELECT * FROM dim_product
