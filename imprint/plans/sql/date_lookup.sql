-- The date feed as a lookup: record id and four dates as text.
WITH d AS (SELECT data.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId,
                  coalesce(measuredDate, 'None') AS measuredDate, coalesce(createDate, 'None') AS createDate,
                  coalesce(updateDate, 'None') AS updateDate, coalesce(publishDate, 'None') AS publishDate
           FROM habitat_results)
SELECT * FROM d
