-- Each store's ten best-earning parts.
-- uses: report_line_facts
SELECT location_code,
       row_number() OVER (PARTITION BY location_code ORDER BY sum(revenue - cost) DESC, part_id)
           ::INT AS place,
       part_id, sum(units)::BIGINT AS units, sum(revenue)::DECIMAL(18, 2) AS revenue,
       sum(revenue - cost)::DECIMAL(18, 2) AS margin
FROM report_line_facts
WHERE revenue IS NOT NULL AND cost IS NOT NULL
GROUP BY location_code, part_id
QUALIFY place <= 10
