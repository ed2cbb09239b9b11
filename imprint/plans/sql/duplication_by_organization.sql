-- Per organization id: least name, photos, duplicates, users, affected users.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h)
SELECT organizationId, min(organizationName) AS organizationName,
       CAST(count(*) AS BIGINT) AS photos, CAST(count_if(c > 1) AS BIGINT) AS duplicate_photos,
       CAST(count(DISTINCT Userid) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN Userid END) AS BIGINT) AS affected_users
FROM r GROUP BY organizationId
