WITH addresses AS (
    SELECT DISTINCT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS address
    FROM email_list WHERE is_active = 1
),
numbered AS (
    SELECT address, split_part(address, '@', 2) AS domain,
           row_number() OVER (PARTITION BY domain ORDER BY address) AS place
    FROM addresses WHERE regexp_full_match(address, '[^@ ;]+@[^@ ;]+')
)
SELECT domain, (place + 99) // 100 AS batch_no, count(*) AS address_count,
       string_agg(address, ';' ORDER BY address) AS recipients
FROM numbered
GROUP BY ALL
