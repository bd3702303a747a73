SELECT date, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(publish_time) - epoch_us(start_time) > 3600000000) AS late_readings,
       CAST(floor(max(epoch_us(publish_time) - epoch_us(start_time)) / 60000000) AS BIGINT) AS max_delay_minutes
FROM typed_fuel GROUP BY date
