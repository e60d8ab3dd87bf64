-- Threshold rule (stand above 18) against every distinct logged step.
SELECT step_id, policy, player_sum,
       CASE WHEN player_sum > 18 THEN 0 ELSE 1 END AS rule_action,
       action = CASE WHEN player_sum > 18 THEN 0 ELSE 1 END AS agrees
FROM (SELECT DISTINCT step_id, policy, player_sum, action FROM hand_steps)
