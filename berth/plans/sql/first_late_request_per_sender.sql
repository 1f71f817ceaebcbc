WITH late AS (SELECT DISTINCT ON (request_id) request_id, requested_at, sender FROM boarding_feed
              WHERE epoch_us(received_at) - epoch_us(requested_at) > 600000000)
SELECT sender, MIN(requested_at) AS first_requested_at, arg_min(request_id, (requested_at, request_id)) AS request_id,
       COUNT(*) AS n_late
FROM late GROUP BY sender
