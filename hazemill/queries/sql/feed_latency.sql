-- uses: distinct_messages
SELECT station_id, count(*) AS messages, sum(deliveries - 1)::BIGINT AS copies,
       count(*) FILTER (received_at > timestamp + INTERVAL 2 HOURS) AS late,
       count(*) FILTER (received_at < timestamp) AS early,
       avg(epoch(received_at - timestamp)) / 60 AS avg_delay_minutes,
       max(epoch(received_at - timestamp)) / 60 AS max_delay_minutes
FROM distinct_messages
JOIN (SELECT message_id, count(*) AS deliveries FROM live_readings GROUP BY ALL) USING (message_id)
GROUP BY ALL
