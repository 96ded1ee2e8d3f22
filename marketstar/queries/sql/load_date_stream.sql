-- uses: loaded_dates
SELECT * FROM loaded_dates
