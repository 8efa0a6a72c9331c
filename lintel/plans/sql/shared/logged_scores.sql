-- The usable probabilities of both logged models.
SELECT model, home_id, scored_at, outcome, probability
FROM score_log
UNPIVOT (probability FOR model IN (prob_a AS a, prob_b AS b))
WHERE outcome IN (0, 1) AND isfinite(probability)
