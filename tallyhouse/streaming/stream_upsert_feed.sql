SELECT * EXCLUDE (feed_id, change_kind, posted_at, received_at), feed_id, posted_at
FROM latest_messages
WHERE change_kind <> 'D'
