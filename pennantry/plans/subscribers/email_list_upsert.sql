WITH usable AS (
    SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (FROM email_list UNION ALL BY NAME FROM email_request)
    WHERE length(address) BETWEEN 1 AND 255
      AND coalesce(is_active, 0) BETWEEN -9 AND 9 AND coalesce(is_test_email, 0) BETWEEN -9 AND 9
),
listed AS (
    SELECT address, is_active, is_test_email, added_at, modified_at
    FROM usable WHERE request_id IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY address
        ORDER BY modified_at DESC NULLS LAST, is_active NULLS LAST, is_test_email NULLS LAST,
                 added_at NULLS LAST) = 1
),
starts AS (
    FROM listed
    UNION ALL
    SELECT address, 1, 0, min(requested_at), NULL
    FROM usable ANTI JOIN listed USING (address) GROUP BY address
)
SELECT s.address AS email,
       coalesce(arg_max(r.is_active, (requested_at, request_id)),
                s.is_active)::TINYINT AS is_active,
       coalesce(arg_max(r.is_test_email, (requested_at, request_id)),
                s.is_test_email)::TINYINT AS is_test_email,
       s.added_at, coalesce(max(requested_at), s.modified_at) AS modified_at
FROM starts s
LEFT JOIN usable r
    ON r.address = s.address AND r.requested_at >= coalesce(s.modified_at, '-infinity')
GROUP BY s.address, s.is_active, s.is_test_email, s.added_at, s.modified_at
