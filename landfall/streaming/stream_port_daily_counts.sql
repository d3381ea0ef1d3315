-- uses: feed_messages
SELECT port AS i94port, arrival_date, count(*) AS arrivals,
       count(*) FILTER (sent_at::DATE - arrival_date > 3) AS late_arrivals,
       max(sent_at) AS last_sent_at
FROM feed_messages
WHERE change_kind = 'N' AND by_air AND arrival_date IS NOT NULL
GROUP BY ALL
