-- Per user, duplicate photos that repeat own pictures and those that other users share.
WITH e AS (SELECT DISTINCT sha256(content) AS h FROM thumbnails WHERE status <> 200),
genuine AS (
  SELECT *, count(*) OVER (PARTITION BY ThumbnailSHA256Hash) AS copies,
         row_number() OVER (PARTITION BY ThumbnailSHA256Hash, Userid ORDER BY _batch_id, _pos) AS nth,
         min(Userid) OVER (PARTITION BY ThumbnailSHA256Hash) <> max(Userid) OVER (PARTITION BY ThumbnailSHA256Hash) AS shared
  FROM photo_ledger
  WHERE ThumbnailSHA256Hash <> 'e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855'
    AND ThumbnailSHA256Hash NOT IN (SELECT h FROM e))
SELECT Userid, count(*) AS duplicate_photos, count_if(nth > 1) AS own_repeats, count_if(shared) AS shared_photos,
       count_if(nth > 1) / count(*) AS own_share, count_if(shared) / count(*) AS shared_share
FROM genuine WHERE copies > 1 GROUP BY Userid
