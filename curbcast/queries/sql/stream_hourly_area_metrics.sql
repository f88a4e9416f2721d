-- uses: hourly_area_metrics
SELECT * FROM hourly_area_metrics WHERE startrnd IS NOT NULL
