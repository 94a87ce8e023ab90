WITH marked AS (
    SELECT *, row_number() OVER history AS place,
           place = 1 OR city IS DISTINCT FROM lag(city) OVER history
                     OR country IS DISTINCT FROM lag(country) OVER history AS moved
    FROM stored_dim_customer
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, dimkey)
),
numbered AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_id ORDER BY place) AS stay FROM marked)
SELECT customer_id, stay, city, country, first(start_date ORDER BY place) AS start_date,
       last(end_date ORDER BY place) AS end_date, count(*) AS versions,
       lag(country) OVER (PARTITION BY customer_id ORDER BY stay) AS previous_country
FROM numbered GROUP BY customer_id, stay, city, country
