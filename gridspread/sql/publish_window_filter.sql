-- STANDALONE: demand records in the first ten UTC publish days
WITH lo AS (SELECT CAST(to_timestamp(floor(min(epoch_us(publish_time)) / 86400000000) * 86400) AS TIMESTAMPTZ) AS t FROM demand_records)
SELECT r.* FROM demand_records r, lo
WHERE epoch_us(r.publish_time) >= epoch_us(lo.t)
  AND epoch_us(r.publish_time) <= epoch_us(lo.t) + 9 * 86400000000 + 86399000000
