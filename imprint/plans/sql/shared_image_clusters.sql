-- Connected components of records linked by a shared image hash.
WITH RECURSIVE edges AS (
  SELECT DISTINCT a.MosquitoHabitatMapperId AS x, b.MosquitoHabitatMapperId AS y
  FROM photo_ledger a JOIN photo_ledger b ON a.ThumbnailSHA256Hash = b.ThumbnailSHA256Hash),
reach(x, y) AS (
  SELECT x, y FROM edges
  UNION
  SELECT reach.x, edges.y FROM reach JOIN edges ON reach.y = edges.x),
comp AS (SELECT x AS id, min(y) AS cluster, count(DISTINCT y) AS size FROM reach GROUP BY x),
shared AS (SELECT ThumbnailSHA256Hash, min(MosquitoHabitatMapperId) AS any_id FROM photo_ledger
           GROUP BY 1 HAVING count(DISTINCT MosquitoHabitatMapperId) >= 2),
per_cluster AS (SELECT comp.cluster, count(*) AS hashes FROM shared JOIN comp ON shared.any_id = comp.id GROUP BY 1)
SELECT id AS MosquitoHabitatMapperId, cluster, CAST(size AS BIGINT) AS size,
       CAST(coalesce(per_cluster.hashes, 0) AS BIGINT) AS hashes
FROM comp LEFT JOIN per_cluster USING (cluster)
WHERE size >= 2
