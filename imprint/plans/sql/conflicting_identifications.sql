-- Names of images that different observations identify as different mosquitoes.
WITH errors AS (SELECT sha256(content) AS h FROM thumbnails WHERE status <> 200 UNION SELECT sha256('')),
named AS (
SELECT ThumbnailSHA256Hash AS h, Genus, CASE WHEN Species = '' THEN 'null' ELSE Species END AS Species, MosquitoHabitatMapperId AS o, Userid AS u
FROM photo_ledger
WHERE PhotoType IN ('LarvaFullBodyPhoto', 'AbdomenCloseupPhoto') AND Genus NOT IN ('null', '')
  AND ThumbnailSHA256Hash NOT IN (SELECT h FROM errors)),
conflict AS (
SELECT h FROM named GROUP BY h
HAVING count(DISTINCT Genus) > 1 OR count(DISTINCT CASE WHEN Species <> 'null' THEN Species END) > 1)
SELECT h AS ThumbnailSHA256Hash, Genus, Species, count(DISTINCT o) AS observations, count(DISTINCT u) AS users
FROM named WHERE h IN (SELECT h FROM conflict) GROUP BY ALL
