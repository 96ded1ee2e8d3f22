-- uses: calendars
SELECT * FROM calendars
