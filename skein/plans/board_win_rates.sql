-- Win fraction and mean signed outcome per learner, side played and checkpoint.
WITH m AS (SELECT DISTINCT * FROM board_steps),
g AS (
  SELECT game_id,
         arg_max({'done': done, 'reward': reward, 'turn': turn}, ply) AS fin,
         arg_min({'side': learner_side, 'learner_id': learner_id, 'board_size': board_size}, ply) AS first,
         max(checkpoint) AS checkpoint
  FROM m GROUP BY game_id),
games AS (
  SELECT game_id, fin.done AS finished, fin.reward AS final_reward, fin.turn AS final_turn,
         CASE WHEN fin.reward = -10 THEN -fin.turn::DOUBLE ELSE fin.reward END AS outcome,
         first.side AS side, first.learner_id AS learner_id, first.board_size AS board_size, checkpoint
  FROM g)
SELECT learner_id, side AS learner_side, checkpoint, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE outcome * side = 1)::BIGINT AS wins,
       (count(*) FILTER (WHERE outcome * side = 1))::DOUBLE / count(*) AS win_rate,
       avg(outcome * side) AS mean_reward
FROM games WHERE finished GROUP BY learner_id, side, checkpoint
