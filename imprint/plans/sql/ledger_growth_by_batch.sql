-- Per batch: rows, cumulative rows, rows repeating an earlier batch's image, new images.
WITH per AS (
  SELECT l._batch_id, count(*) AS rows,
         count_if(EXISTS (SELECT 1 FROM photo_ledger e
                          WHERE e.ThumbnailSHA256Hash = l.ThumbnailSHA256Hash AND e._batch_id < l._batch_id)) AS repeat_rows,
         count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM photo_ledger e
                          WHERE e.ThumbnailSHA256Hash = l.ThumbnailSHA256Hash AND e._batch_id < l._batch_id)
                        THEN l.ThumbnailSHA256Hash END) AS new_images
  FROM photo_ledger l GROUP BY l._batch_id)
SELECT CAST(_batch_id AS BIGINT) AS _batch_id, CAST(rows AS BIGINT) AS rows,
       CAST(sum(rows) OVER (ORDER BY _batch_id) AS BIGINT) AS cumulative_rows,
       CAST(repeat_rows AS BIGINT) AS repeat_rows, CAST(new_images AS BIGINT) AS new_images
FROM per
