WITH totals AS (
    SELECT msg_partition, msg_offset, coalesce(speed < 10, false) AS too_slow, 1 AS n,
           coalesce(vehicle_count, 200) AS vehicles, coalesce(speed, 70) AS speed
    FROM (${decoded_payloads})
)
SELECT msg_partition, msg_offset, rounded_index::DOUBLE AS congestion_index,
       level AS congestion_level, too_slow
FROM (${scored_totals})
