-- Today's enrollments by trimmed type.
SELECT trim(product_type, ' ') AS product_type, count(*) AS enrollments FROM product_enrollments GROUP BY 1
