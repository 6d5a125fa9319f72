-- Everything but the suggestion.
SELECT product_name, product_name IN (SELECT product_name FROM dim_products) AS known_name,
       last(category ORDER BY batch_date, record_no)
           FILTER (category NOT IN (SELECT token FROM missing_tokens)) AS delivered_category
FROM raw_products
WHERE product_name NOT IN (SELECT token FROM missing_tokens)
GROUP BY product_name
