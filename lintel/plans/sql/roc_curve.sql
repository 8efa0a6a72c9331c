WITH steps AS (
    SELECT model, probability, count(*) FILTER (outcome = 0) AS neg, count(*) FILTER (outcome = 1) AS pos
    FROM {{logged_scores}}
    GROUP BY ALL
), points AS (
    SELECT model, (sum(neg) OVER down)::BIGINT AS fp, (sum(pos) OVER down)::BIGINT AS tp, probability AS threshold
    FROM steps
    WINDOW down AS (PARTITION BY model ORDER BY probability DESC)
    QUALIFY row_number() OVER down = 1 OR lead([neg, pos]) OVER down IS DISTINCT FROM [neg, pos]
    UNION ALL
    VALUES ('a', 0, 0, NULL), ('b', 0, 0, NULL)
)
SELECT *, fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr, tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr
FROM points
