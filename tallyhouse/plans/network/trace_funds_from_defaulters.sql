WITH RECURSIVE reached(account_id, reached_on, is_source) AS (
    SELECT account_id, day, true
    FROM bank_loans JOIN calendar USING (date) JOIN homes USING (account_id)
    WHERE status IN ('B', 'D')
    UNION
    SELECT payee, day, false FROM reached JOIN transfers ON payer = account_id AND day >= reached_on
)
SELECT account_id, min(reached_on) AS reached_on, bool_or(is_source) AS is_source
FROM reached
GROUP BY account_id
