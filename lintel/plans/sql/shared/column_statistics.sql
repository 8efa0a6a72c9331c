-- Moments and quartiles of each column of the enclosing statement's "cells".
SELECT column_name, ordinal, count(value) AS n_values, count(*) - count(value) AS n_missing,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS maximum,
       CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0
            ELSE avg(pow(value - centre, 3)) / pow(avg(pow(value - centre, 2)), 1.5)
                 * sqrt(count(value) * (count(value) - 1)) / (count(value) - 2) END AS skewness
FROM (SELECT *, avg(value) OVER (PARTITION BY column_name) AS centre FROM cells)
GROUP BY column_name, ordinal
