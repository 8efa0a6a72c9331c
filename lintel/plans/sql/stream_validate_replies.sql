WITH replies AS (SELECT DISTINCT *, (replied_at AT TIME ZONE 'UTC')::DATE AS replied_day FROM reply_archive)
SELECT replied_day, status, count(*) AS n_replies,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY replied_day) AS day_pct
FROM {{checked_replies}}
GROUP BY replied_day, status
