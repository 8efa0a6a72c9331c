-- The statistics of the most skewed varying column of the enclosing statement's "cells".
SELECT * FROM {{column_statistics}}
WHERE skewness IS NOT NULL AND minimum < maximum
ORDER BY abs(skewness) DESC, ordinal
LIMIT 1
