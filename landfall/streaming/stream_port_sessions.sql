-- uses: feed_messages
WITH marked AS (
    SELECT port, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY port ORDER BY sent_at) + INTERVAL 6 HOURS
               AS opens
    FROM feed_messages
    WHERE port <> ''
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY port ORDER BY sent_at) AS session_no
    FROM marked
)
SELECT port AS i94port, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS messages
FROM numbered
GROUP BY port, session_no
