SELECT reason,
       count(*) FILTER (arm = 'call') AS called,
       count(*) FILTER (arm = 'holdout') AS held_out,
       avg(success::INT) FILTER (arm = 'call') AS call_rate,
       avg(success::INT) FILTER (arm = 'holdout') AS holdout_rate,
       call_rate - holdout_rate AS uplift,
       sqrt(call_rate * (1 - call_rate) / called + holdout_rate * (1 - holdout_rate) / held_out)
           AS std_error
FROM campaign_members
WHERE success IS NOT NULL AND arm IN ('call', 'holdout')
GROUP BY reason
