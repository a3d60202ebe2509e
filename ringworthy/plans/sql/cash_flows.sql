-- uses: customer_features
SELECT customer_id, inflow_recent, inflow_prior, outflow_recent, net_flow_12m
FROM customer_features
