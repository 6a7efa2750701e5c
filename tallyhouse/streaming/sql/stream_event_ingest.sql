-- uses: distinct_events
SELECT * FROM distinct_events
