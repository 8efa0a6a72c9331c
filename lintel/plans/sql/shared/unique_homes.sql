-- Each home once.
SELECT DISTINCT * FROM {{tidy_homes}}
