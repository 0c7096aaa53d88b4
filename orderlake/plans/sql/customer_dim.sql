-- over: layers
SELECT * FROM dim_customer
