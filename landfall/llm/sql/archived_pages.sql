WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Ten hexadecimal digits make eight of base32.
       array_to_string(
           list_transform(
               range(32),
               lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   1 + ((('0x' || substr(sha1(payload), 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) & 31)
               ]
           ),
           ''
       ) AS payload_digest,
       CASE WHEN page_id = holder THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(holder, page_id) AS refers_to
FROM captures
