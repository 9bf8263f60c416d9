-- Every captured line with its decoded length and, unless it is a good packet, the reason.
WITH decoded AS (
    SELECT *,
        CASE WHEN regexp_full_match(payload, '[A-Za-z0-9+/]+={0,2}') AND length(payload) % 4 = 0
            THEN hex(from_base64(payload)) END AS digits
    FROM packet_capture
)
SELECT *,
    (length(digits) // 2)::INTEGER AS byte_count,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'missing'
        WHEN digits IS NULL THEN 'not_base64'
        WHEN byte_count < 29 THEN 'short_header'
        WHEN digits[13:14] = '06' AND byte_count < 90 THEN 'short_body'
        WHEN digits[13:14] = '02' AND byte_count < 79 THEN 'short_body'
    END AS reason
FROM decoded
