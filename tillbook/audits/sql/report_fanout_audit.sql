-- Revenue overstated by repeated report rows.
-- uses: report_line_facts
SELECT location_code, sourcing, is_return, count(*) AS line_count,
       count(*) FILTER (copies > 1) AS repeated_lines, sum(copies)::BIGINT AS report_rows,
       max(copies) AS max_copies, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(revenue * (copies - 1)), 0)::DECIMAL(18, 2) AS excess_revenue
FROM report_line_facts
GROUP BY ALL
