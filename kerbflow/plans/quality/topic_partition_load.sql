WITH keys AS (
    SELECT time_bucket(INTERVAL 1 HOUR, broker_time) AS hour_start, msg_partition, msg_key, count(*) AS n
    FROM sensor_messages GROUP BY ALL
)
SELECT hour_start, msg_partition, (sum(n) OVER slot)::BIGINT AS messages,
       messages / sum(n) OVER (PARTITION BY hour_start) AS share_of_hour, msg_key AS top_key,
       CASE WHEN msg_key IS NOT NULL THEN n / messages END AS top_key_share
FROM keys WINDOW slot AS (PARTITION BY hour_start, msg_partition)
QUALIFY row_number() OVER (slot ORDER BY msg_key IS NULL, n DESC, msg_key) = 1
