-- Per-actor transitions of finished games with outcome rewards on each actor's last move.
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
t AS (
  SELECT m.*, gm.final_reward, gm.final_turn,
         lead(board) OVER (PARTITION BY m.game_id, turn ORDER BY ply) AS next_board
  FROM m JOIN games gm USING (game_id) WHERE gm.finished)
SELECT move_id, game_id, learner_id, ts, turn, board, action,
       CASE WHEN next_board IS NOT NULL THEN 0.0
            WHEN final_reward = -10 THEN CASE WHEN turn = final_turn THEN -10.0 ELSE 0.0 END
            WHEN turn = 1 THEN final_reward ELSE -final_reward END AS reward,
       next_board IS NULL AS done, next_board
FROM t
