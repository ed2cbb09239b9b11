-- Ledger rows breaking the ledger's rules, one row per rule.
WITH u AS (SELECT PhotoUrl, count(*) AS k FROM photo_ledger GROUP BY 1)
SELECT _batch_id, _pos, 'bad_hash' AS rule, PhotoUrl FROM photo_ledger
  WHERE ThumbnailSHA256Hash IS NULL OR NOT regexp_full_match(ThumbnailSHA256Hash, '[0-9a-f]{64}')
UNION ALL
SELECT _batch_id, _pos, 'bad_type', PhotoUrl FROM photo_ledger
  WHERE PhotoType IS NULL OR PhotoType NOT IN ('LarvaFullBodyPhoto', 'WaterSourcePhoto', 'AbdomenCloseupPhoto')
UNION ALL
SELECT _batch_id, _pos, 'thumb_mismatch', PhotoUrl FROM photo_ledger
  WHERE ThumbnailUrl IS DISTINCT FROM (CASE WHEN strpos(PhotoUrl, '/') = 0 THEN PhotoUrl || '/thumb.jpg' ELSE left(PhotoUrl, length(PhotoUrl) - strpos(reverse(PhotoUrl), '/')) || '/thumb.jpg' END)
UNION ALL
SELECT _batch_id, _pos, 'not_app', PhotoUrl FROM photo_ledger
  WHERE DataSource IS DISTINCT FROM 'GLOBE Observer App'
UNION ALL
SELECT l._batch_id, l._pos, 'repeated_url', l.PhotoUrl FROM photo_ledger l JOIN u ON l.PhotoUrl = u.PhotoUrl
  WHERE u.k > 1
UNION ALL
SELECT _batch_id, _pos, 'null_value', PhotoUrl FROM photo_ledger
  WHERE ThumbnailSHA256Hash IS NULL OR ThumbnailUrl IS NULL OR protocol IS NULL OR DataSource IS NULL OR MeasuredAt IS NULL OR PhotoUrl IS NULL OR PhotoType IS NULL OR WaterSourceType IS NULL OR WaterSource IS NULL OR MeasurementLatitude IS NULL OR MeasurementLongitude IS NULL OR LocationMethod IS NULL OR LocationAccuracyM IS NULL OR MosquitoHabitatMapperId IS NULL OR Userid IS NULL OR LastIdentifyStage IS NULL OR Genus IS NULL OR Species IS NULL OR MosquitoAdults IS NULL OR MosquitoPupae IS NULL OR LarvaeCount IS NULL OR MosquitoEggs IS NULL OR MosquitoEggCount IS NULL OR Comments IS NULL OR BreedingGroundEliminated IS NULL OR GlobeTeams IS NULL OR organizationId IS NULL OR organizationName IS NULL OR siteId IS NULL OR siteName IS NULL OR ExtraData IS NULL OR MeasurementElevation IS NULL
