-- The business days, and whether a run ended on the day after each.
SELECT day::DATE AS business_date, EXISTS (
    FROM run_log
    WHERE lower(rtrim(code, ' ')) = 'eod event' AND lower(rtrim(description, ' ')) = 'step end'
      AND modified_date::DATE = day::DATE + 1
) AS refreshed
FROM generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY) AS days(day)
