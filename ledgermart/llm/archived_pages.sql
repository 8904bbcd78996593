-- What the archives must hold for each page.
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha1(coalesce(html, '')) AS payload_digest,
         max(page_id) OVER (PARTITION BY html) AS original
  FROM pages
), records AS (
  SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to
FROM records
