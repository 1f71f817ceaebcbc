WITH f AS (SELECT DISTINCT ON (request_id) * FROM boarding_feed
           WHERE epoch_us(received_at) - epoch_us(requested_at) <= 3600000000)
SELECT sender, date_trunc('hour', requested_at) AS window_start, COUNT(*) AS n FROM f GROUP BY ALL
