-- over: layers
SELECT * FROM dim_geography
