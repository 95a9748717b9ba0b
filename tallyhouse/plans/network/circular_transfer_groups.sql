WITH RECURSIVE edges AS (
    SELECT DISTINCT payer, payee FROM transfers
), paths(origin, goal) AS (
    SELECT * FROM edges
    UNION
    SELECT origin, payee FROM paths JOIN edges ON payer = goal
)
SELECT origin AS account_id, min(goal) AS group_id, count(*) AS group_size
FROM (SELECT origin, goal FROM paths INTERSECT SELECT goal, origin FROM paths)
GROUP BY origin
