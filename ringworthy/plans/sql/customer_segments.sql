-- uses: dated_listing
SELECT * EXCLUDE (as_of, is_contactable, reasons, listed_reason) REPLACE (
           checking_balance::DOUBLE AS checking_balance,
           savings_balance::DOUBLE AS savings_balance,
           deposit_balance::DOUBLE AS deposit_balance,
           inflow_recent::DOUBLE AS inflow_recent,
           inflow_prior::DOUBLE AS inflow_prior,
           outflow_recent::DOUBLE AS outflow_recent,
           net_flow_12m::DOUBLE AS net_flow_12m)
FROM dated_listing
WHERE as_of = '2026-09-30'
