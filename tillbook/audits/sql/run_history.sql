-- The runs in the step log.
WITH steps AS (
    SELECT DISTINCT modified_date AS logged_at, step::INT AS step
    FROM run_log
    JOIN range(1, 14) AS numbers(step)
      ON lower(rtrim(description, ' ')) = 'step ' || if(step = 13, 'end', step::VARCHAR)
    WHERE lower(rtrim(code, ' ')) = 'eod event' AND modified_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (step = 1) OVER (ORDER BY logged_at, step) AS run FROM steps
), timed AS (
    SELECT *, epoch_us(lead(logged_at) OVER (PARTITION BY run ORDER BY logged_at, step))
              - epoch_us(logged_at) AS silence
    FROM numbered
    WHERE run > 0
)
SELECT min(logged_at) AS started_at, min(logged_at)::DATE - 1 AS business_date,
       max(step) AS last_step, max(step) = 13 AS completed,
       (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) // 1000000 AS seconds,
       first(step ORDER BY silence DESC, step) FILTER (silence IS NOT NULL) AS slowest_step
FROM timed
GROUP BY run
