-- Visit count and value sum of every prefix of every finished game with a legal final move.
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
  FROM g),
paths AS (
  SELECT m.game_id, gm.board_size, list(m.action ORDER BY m.ply) AS path, gm.outcome
  FROM m JOIN games gm USING (game_id)
  WHERE gm.finished AND gm.final_reward <> -10
  GROUP BY m.game_id, gm.board_size, gm.outcome),
nodes AS (
  SELECT board_size, path[1:depth] AS path, depth,
         CASE WHEN depth % 2 = 0 THEN outcome ELSE -outcome END AS v
  FROM (SELECT board_size, path, outcome, unnest(range(0, len(path) + 1)) AS depth FROM paths)),
tree AS (
  SELECT board_size, path, any_value(depth)::INT AS depth, count(*)::BIGINT AS n, sum(v) AS q
  FROM nodes GROUP BY board_size, path)
SELECT board_size, path, depth, n, q FROM tree
