-- Distinct requests of a kind that no job answers, with the kind that may have been meant.
WITH known AS (
    SELECT unnest(['publisher', 'magazine', 'subscriber', 'signup', 'subscription', 'order'])
        AS kind
),
unhandled AS (
    SELECT DISTINCT request_id, kind,
           lower(regexp_replace(kind, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
               AS tidied
    FROM intake_requests
    ANTI JOIN known USING (kind)
)
SELECT request_id, unhandled.kind, known.kind AS likely_kind
FROM unhandled
LEFT JOIN known ON known.kind = tidied
