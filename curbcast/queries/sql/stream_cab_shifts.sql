-- uses: cab_shifts
SELECT * FROM cab_shifts
