SELECT account_id, * EXCLUDE (account_id, day, month_start, money), 'extract' AS origin
FROM cleaned ANTI JOIN latest_messages USING (trans_id)
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, change_kind, posted_at, received_at), 'feed' AS origin
FROM latest_messages SEMI JOIN bank_accounts USING (account_id)
WHERE change_kind <> 'D'
