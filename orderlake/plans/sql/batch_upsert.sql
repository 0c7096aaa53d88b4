-- over: batch layers
SELECT * FROM silver
