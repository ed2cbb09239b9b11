-- Ledger rows whose hash is that of an error page or of an empty body.
WITH e AS (SELECT sha256(content) AS h, min(status) AS s FROM thumbnails WHERE status <> 200 GROUP BY 1)
SELECT l._batch_id, l._pos, l.MosquitoHabitatMapperId, l.PhotoUrl, l.ThumbnailSHA256Hash,
       CASE WHEN l.ThumbnailSHA256Hash = 'e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855' THEN 'empty' ELSE 'http_' || CAST(e.s AS VARCHAR) END AS kind
FROM photo_ledger l LEFT JOIN e ON l.ThumbnailSHA256Hash = e.h
WHERE l.ThumbnailSHA256Hash = 'e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855' OR e.h IS NOT NULL
