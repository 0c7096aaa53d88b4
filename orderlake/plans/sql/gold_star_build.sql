-- over: layers
SELECT * FROM fact
