SELECT change_kind,
       list_min([minutes FOR minutes IN [1, 10, 60, 120, 1440, 2880]
                 IF received_at <= posted_at + to_minutes(minutes)]) AS within_minutes,
       count(*) AS messages,
       sum(count(*)) OVER (PARTITION BY change_kind ORDER BY within_minutes)
           / sum(count(*)) OVER (PARTITION BY change_kind) AS share_so_far
FROM messages
GROUP BY change_kind, within_minutes
