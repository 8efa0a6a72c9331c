SELECT temperature, source, status, count(*) AS n_calls,
       100 * count(*) / (SELECT count(*) FROM explain_requests) AS call_pct
FROM {{checked_calls}}
GROUP BY temperature, source, status
