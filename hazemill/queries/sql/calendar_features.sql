-- uses: typed_projection
SELECT *, hour(timestamp) AS hour, dayofweek(timestamp) AS day_of_week, timestamp::DATE AS date
FROM typed_projection
