SELECT 'normal' AS mode, coalesce(string_agg(email, ';' ORDER BY email), '') AS recipients,
       count(*) AS address_count
FROM email_list WHERE is_active = 1
UNION ALL
SELECT 'test', coalesce(string_agg(email, ';' ORDER BY email), ''), count(*)
FROM email_list WHERE is_active = 1 AND is_test_email = 1
