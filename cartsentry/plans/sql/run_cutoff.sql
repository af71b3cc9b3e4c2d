-- Midnight of the run date, 2025-01-01, minus 18 calendar months.
SELECT CAST(DATE '2025-01-01' - INTERVAL 18 MONTH AS TIMESTAMP) AS cutoff
