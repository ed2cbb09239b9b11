-- The duplication kinds rolled up to each record.
WITH cnt AS (
  SELECT *, count(*) OVER (PARTITION BY ThumbnailSHA256Hash) AS copies,
         count(*) OVER (PARTITION BY ThumbnailSHA256Hash, MosquitoHabitatMapperId) AS n_obs,
         count(*) OVER (PARTITION BY ThumbnailSHA256Hash, PhotoType) AS n_type
  FROM photo_ledger)
SELECT MosquitoHabitatMapperId, bool_or(copies > 1) AS removed, bool_or(n_obs > 1) AS within_observation,
       bool_or(copies > n_obs) AS across_observations, bool_or(n_type > 1) AS within_type,
       bool_or(copies > n_type) AS across_types
FROM cnt GROUP BY MosquitoHabitatMapperId
