-- Ledger rows whose image an earlier row shows, with that image's first submission.
WITH errors AS (
  SELECT sha256(content) AS h FROM thumbnails WHERE status <> 200
  UNION SELECT 'e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855'
), firsts AS (
  SELECT ThumbnailSHA256Hash AS h, _batch_id AS b, _pos AS p, MosquitoHabitatMapperId AS o, Userid AS u
  FROM photo_ledger
  QUALIFY row_number() OVER (PARTITION BY ThumbnailSHA256Hash ORDER BY _batch_id, _pos, MosquitoHabitatMapperId, Userid) = 1
)
SELECT l._batch_id, l._pos, l.PhotoUrl, l.MosquitoHabitatMapperId, l.Userid,
       f.b AS first_batch, f.o AS first_observation, f.u AS first_user,
       l.Userid IS NOT DISTINCT FROM f.u AS same_user
FROM photo_ledger l JOIN firsts f ON l.ThumbnailSHA256Hash = f.h
WHERE l.ThumbnailSHA256Hash NOT IN (SELECT h FROM errors WHERE h IS NOT NULL) AND (l._batch_id, l._pos) <> (f.b, f.p)
