-- Photo URLs stored in more than one ledger row.
SELECT PhotoUrl, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT _batch_id) AS BIGINT) AS batches,
       CAST(count(DISTINCT MosquitoHabitatMapperId) AS BIGINT) AS observations,
       count(DISTINCT ThumbnailSHA256Hash) = 1 AS same_hash
FROM photo_ledger GROUP BY PhotoUrl HAVING count(*) >= 2
