WITH judged AS (
    SELECT broker_time::DATE AS arrival_date, msg_key, reject_reason,
           count(*) OVER (PARTITION BY broker_time::DATE, msg_key) AS sent
    FROM sensor_messages LEFT JOIN (${message_quarantine}) USING (msg_partition, msg_offset)
)
SELECT arrival_date, msg_key, reject_reason, count(*) AS rejected, sent, count(*) / sent AS reject_share
FROM judged WHERE reject_reason IS NOT NULL GROUP BY arrival_date, msg_key, reject_reason, sent
