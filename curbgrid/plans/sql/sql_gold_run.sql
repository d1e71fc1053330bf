-- uses: gold_trips_table
SELECT * FROM gold_trips_table
