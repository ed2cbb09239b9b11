-- Images submitted by at least two users.
SELECT ThumbnailSHA256Hash, CAST(count(DISTINCT Userid) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT MosquitoHabitatMapperId) AS BIGINT) AS observations
FROM photo_ledger GROUP BY ThumbnailSHA256Hash HAVING count(DISTINCT Userid) >= 2
