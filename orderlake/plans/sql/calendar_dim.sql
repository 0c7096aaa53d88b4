-- over: layers
SELECT * FROM dim_date
