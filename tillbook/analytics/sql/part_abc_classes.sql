-- Parts classed by their cumulative share of net revenue.
-- uses: report_line_facts
WITH ranked AS (
    SELECT part_id, revenue, row_number() OVER falling AS place,
           sum(revenue) OVER falling AS reached, sum(revenue) OVER () AS total
    FROM (SELECT part_id, sum(revenue)::DECIMAL(18, 2) AS revenue FROM report_line_facts GROUP BY 1)
    WHERE revenue > 0
    WINDOW falling AS (ORDER BY revenue DESC, part_id)
)
SELECT part_id, revenue, place, reached::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN reached - revenue < 0.8 * total THEN 'A'
            WHEN reached - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
