"""Jobs: each takes a Spark session and the landed-table folder and returns a DataFrame."""
