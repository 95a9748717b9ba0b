WITH RECURSIVE shares AS (
    SELECT payer, payee, sum(amount) / sum(sum(amount)) OVER (PARTITION BY payer) AS share
    FROM transfers GROUP BY payer, payee
), ranks(iteration, account_id, score) AS (
    SELECT 0, account_id, 1 / count(*) OVER () FROM homes
    UNION ALL
    SELECT iteration + 1, account_id,
           (0.15 + 0.85 * sum(CASE WHEN pays THEN 0 ELSE score END) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0)
    FROM ranks
    LEFT JOIN (SELECT DISTINCT payer AS account_id, true AS pays FROM shares) USING (account_id)
    LEFT JOIN (SELECT payee AS account_id, sum(score * share) AS received
               FROM ranks JOIN shares ON payer = account_id GROUP BY payee) USING (account_id)
    WHERE iteration < 20
)
SELECT account_id, score FROM ranks WHERE iteration = 20
