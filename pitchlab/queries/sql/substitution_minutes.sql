-- uses: timed_listings
SELECT * EXCLUDE (starter) FROM timed_listings WHERE last_minute IS NOT NULL
