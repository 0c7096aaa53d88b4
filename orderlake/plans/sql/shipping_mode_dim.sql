-- over: layers
SELECT * FROM dim_shipping_mode
