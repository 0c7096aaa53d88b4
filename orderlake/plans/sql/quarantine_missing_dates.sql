-- over: layers
SELECT * FROM quarantine
