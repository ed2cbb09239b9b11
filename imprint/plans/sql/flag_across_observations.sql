-- Photo rows whose image also appears in another record.
WITH cnt AS (
  SELECT *, count(*) OVER (PARTITION BY ThumbnailSHA256Hash) AS copies,
         count(*) OVER (PARTITION BY ThumbnailSHA256Hash, MosquitoHabitatMapperId) AS n_obs,
         count(*) OVER (PARTITION BY ThumbnailSHA256Hash, PhotoType) AS n_type
  FROM photo_ledger)
SELECT _batch_id, _pos, MosquitoHabitatMapperId, PhotoType, ThumbnailSHA256Hash,
       CAST(copies AS BIGINT) AS copies, CAST(n_obs AS BIGINT) AS n_obs, CAST(n_type AS BIGINT) AS n_type
FROM cnt WHERE copies > n_obs
