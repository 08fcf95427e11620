SELECT 'Customers Missing Name' AS check_name,
       count(*) FILTER (regexp_full_match(coalesce(customer_name, ''), ' *')) AS issues_found
FROM customers
