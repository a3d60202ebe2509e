-- The five standard reasons with their urgencies and the sentence that callers see.
SELECT * FROM (VALUES
    ('ATTRITION_RISK', 1.00,
     'A sizeable depositor is using the bank much less than a quarter ago.'),
    ('SALARY_LOST', 0.95,
     'Pay used to arrive here regularly and no longer does.'),
    ('REACTIVATE', 0.70,
     'The customer has gone silent but has left money with us.'),
    ('IDLE_CASH', 0.55,
     'A large sum earns nothing in checking and there is no savings account.'),
    ('CROSS_SELL', 0.45,
     'The customer is doing more with us but holds only one product.')
) AS known(reason, urgency, rationale)
