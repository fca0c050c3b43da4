, top AS (SELECT * FROM countries ORDER BY total_revenue DESC, country LIMIT 20)
SELECT CAST(count(*) AS BIGINT) AS country_count, CAST(max(total_revenue) AS DECIMAL(15,2)) AS top_revenue,
  (SELECT country FROM top ORDER BY total_revenue DESC, country LIMIT 1) AS top_country
FROM top
