-- A customer's returns should not outweigh what they bought in the same month.
SELECT customer_id FROM {{ ref('serve_monthly_revenue') }} WHERE total_net_value < 0
