-- An expression: overall_cond as a number, or null if it is none.
CASE WHEN regexp_full_match(overall_cond, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND abs(try_cast(overall_cond AS DOUBLE)) < 1e18
     THEN try_cast(overall_cond AS DOUBLE) END
