WITH survivors AS (
    SELECT customer_id, start_date, max(dimkey) AS kept_dimkey,
           coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30') AS end_date
    FROM stored_dim_customer GROUP BY customer_id, start_date
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date)
)
SELECT dimkey, customer_id, start_date, kept_dimkey, s.end_date,
       CASE WHEN dimkey <> kept_dimkey THEN 'merged' WHEN v.end_date <> s.end_date THEN 'redated'
            ELSE 'kept' END AS repair,
       if(dimkey = kept_dimkey, 0, (SELECT count(*) FROM stored_fact WHERE customerkey = dimkey)) AS moved_facts
FROM stored_dim_customer v JOIN survivors s USING (customer_id, start_date)
