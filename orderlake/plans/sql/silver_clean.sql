-- over: layers
SELECT * FROM silver
