-- Row counts of the refresh in each mode.
-- uses: report_rows, report_daily_changes, report_daily_refresh
SELECT 'Y' AS mode, (SELECT count(*) FROM stored_report) AS rows_before,
       count(*) FILTER (change_type <> 'insert') AS rows_deleted,
       count(*) FILTER (change_type = 'insert') AS rows_inserted,
       (SELECT count(*) FROM report_daily_refresh) AS rows_after
FROM report_daily_changes
UNION ALL
SELECT 'N', count(*), count(*),
       (SELECT count(*) FROM report_rows), (SELECT count(*) FROM report_rows)
FROM stored_report
UNION ALL
SELECT 'X', count(*), count(*), 0, 0 FROM stored_report
