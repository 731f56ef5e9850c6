SELECT email, is_active, is_test_email, added_at, modified_at FROM email_list
UNION ALL
SELECT email, coalesce(is_active, 1)::TINYINT, coalesce(is_test_email, 0)::TINYINT,
       TIMESTAMPTZ '2025-06-13 00:00:00+00', TIMESTAMPTZ '2025-06-13 00:00:00+00'
FROM (SELECT DISTINCT * FROM email_request)
WHERE length(email) BETWEEN 1 AND 255
  AND coalesce(is_active, 0) BETWEEN -9 AND 9 AND coalesce(is_test_email, 0) BETWEEN -9 AND 9
