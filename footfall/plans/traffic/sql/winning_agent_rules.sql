-- For each agent in the enclosing statement's `requests` that matches a rule, the one that wins.
SELECT user_agent, family, is_bot
FROM (SELECT DISTINCT user_agent FROM requests)
JOIN agent_rules ON contains(
    translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
QUALIFY row_number() OVER (PARTITION BY user_agent ORDER BY priority, rule_id) = 1
