-- Means, index and level of a relation totals(n, vehicles, speed), rounded in whole numbers.
WITH billionths AS (
    SELECT *, n::HUGEINT * 1000000000 AS divisor, vehicles::HUGEINT * 1000000000 AS v,
           (speed::DECIMAL(38, 9) * 1000000000)::HUGEINT AS s,
           greatest(0, 70 * divisor - s) + least(30 * divisor, v * 15 // 100) AS i
    FROM totals
),
rounded AS (
    SELECT * EXCLUDE (divisor, v, s, i),
        (sign(v) * ((200 * abs(v) + divisor) // (2 * divisor)))::BIGINT * 0.01 AS rounded_vehicles,
        (sign(s) * ((200 * abs(s) + divisor) // (2 * divisor)))::BIGINT * 0.01 AS rounded_speed,
        (sign(i) * ((200 * abs(i) + divisor) // (2 * divisor)))::BIGINT * 0.01 AS rounded_index
    FROM billionths
)
SELECT *, CASE WHEN rounded_index >= 75 THEN 'CRITICAL' WHEN rounded_index >= 50 THEN 'HIGH'
               WHEN rounded_index >= 25 THEN 'MODERATE' ELSE 'LOW' END AS level
FROM rounded
