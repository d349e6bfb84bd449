-- Every message with its payload fields, null where one is absent or of the wrong kind.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS doc FROM sensor_messages
),
fields AS (
    SELECT * EXCLUDE (doc), coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(doc, '$.sensor_id') = 'VARCHAR' THEN doc ->> '$.sensor_id' END AS sensor_id,
        CASE WHEN json_type(doc, '$.junction_name') = 'VARCHAR' THEN doc ->> '$.junction_name' END
            AS junction_name,
        CASE WHEN json_type(doc, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.vehicle_count' AS INTEGER) END AS vehicle_count,
        CASE WHEN json_type(doc, '$.avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN doc ->> '$.avg_speed' END AS speed_text,
        regexp_extract(
            doc ->> '$.timestamp',
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hh', 'mm']
        ) AS stamp
    FROM parsed
)
SELECT * EXCLUDE (stamp, speed_text),
    TRY_CAST(stamp.clock AS TIMESTAMP) - to_minutes(coalesce(
        TRY_CAST(stamp.sign || stamp.hh AS INTEGER) * 60 + TRY_CAST(stamp.sign || stamp.mm AS INTEGER), 0
    )) AS event_time,
    speed_text::DOUBLE AS avg_speed,
    TRY_CAST(speed_text AS DECIMAL(24, 9)) AS speed
FROM fields
