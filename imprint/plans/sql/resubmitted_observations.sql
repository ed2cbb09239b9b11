-- Observations whose images all occur in one earlier observation.
WITH errors AS (SELECT sha256(content) AS h FROM thumbnails WHERE status <> 200 UNION SELECT sha256('')),
good AS (SELECT MosquitoHabitatMapperId AS id, ThumbnailSHA256Hash AS h, MeasuredAt, Userid FROM photo_ledger
         WHERE ThumbnailSHA256Hash NOT IN (SELECT h FROM errors)),
images AS (SELECT DISTINCT id, h FROM good),
obs AS (SELECT id, min(MeasuredAt) AS at, min(Userid) AS u, count(DISTINCT h) AS n FROM good GROUP BY id),
shared AS (SELECT a.id, b.id AS other, count(*) AS n FROM images a JOIN images b ON a.h = b.h AND a.id <> b.id GROUP BY ALL),
within AS (
SELECT a.id, b.id AS original, a.n AS images, b.n AS original_images, a.u = b.u AS same_user,
       row_number() OVER (PARTITION BY a.id ORDER BY b.at, b.id) AS r
FROM shared s JOIN obs a ON a.id = s.id AND a.n = s.n JOIN obs b ON b.id = s.other
WHERE b.at < a.at OR (b.at = a.at AND b.id < a.id))
SELECT id AS MosquitoHabitatMapperId, original, images, original_images, same_user FROM within WHERE r = 1
