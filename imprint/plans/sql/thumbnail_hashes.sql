-- Every object on the image host with the hash of its body.
SELECT url, any_value(status) AS status, CAST(any_value(octet_length(content)) AS BIGINT) AS bytes,
       any_value(sha256(content)) AS sha256
FROM thumbnails GROUP BY url
