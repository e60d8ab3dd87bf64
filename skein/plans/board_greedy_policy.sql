-- Best legal cell per learner and board of the fitted tables; missing cells count as 0.
-- Synchronous sweeps as a recursive query: each step reads only the previous sweep's table.
WITH RECURSIVE m AS (SELECT DISTINCT * FROM board_steps),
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
  FROM m JOIN games gm USING (game_id) WHERE gm.finished),
tr AS (
SELECT move_id, game_id, learner_id, ts, turn, board, action,
       CASE WHEN next_board IS NOT NULL THEN 0.0
            WHEN final_reward = -10 THEN CASE WHEN turn = final_turn THEN -10.0 ELSE 0.0 END
            WHEN turn = 1 THEN final_reward ELSE -final_reward END AS reward,
       next_board IS NULL AS done, next_board
FROM t
),
pairs AS (SELECT learner_id, board, action, count(*) AS n, sum(reward) AS sr FROM tr GROUP BY learner_id, board, action),
edges AS (SELECT learner_id, board, action, next_board, count(*) AS c FROM tr WHERE NOT done
          GROUP BY learner_id, board, action, next_board),
sw(it, learner_id, board, action, q) AS (
  SELECT 0, learner_id, board, action, 0.0::DOUBLE FROM pairs
  UNION ALL
  SELECT p.it + 1, p.learner_id, p.board, p.action,
         p.q + 0.05 * ((pr.sr + 1.0 * coalesce(b.sv, 0.0)) / pr.n - p.q)
  FROM sw p JOIN pairs pr ON p.learner_id = pr.learner_id AND p.board = pr.board AND p.action = pr.action
  LEFT JOIN (
    SELECT e.learner_id, e.board, e.action, sum(e.c * v.v) AS sv
    FROM edges e JOIN (
      SELECT learner_id, board,
             CASE WHEN count(*) < length(board) THEN greatest(max(q), 0.0) ELSE max(q) END AS v
      FROM sw GROUP BY learner_id, board) v
      ON e.learner_id = v.learner_id AND e.next_board = v.board
    GROUP BY e.learner_id, e.board, e.action) b ON p.learner_id = b.learner_id AND p.board = b.board AND p.action = b.action
  WHERE p.it < 50),
qt AS (SELECT s.learner_id, s.board, s.action, pr.n, s.q FROM sw s JOIN pairs pr ON s.learner_id = pr.learner_id AND s.board = pr.board AND s.action = pr.action
       WHERE s.it = 50),
boards AS (SELECT DISTINCT learner_id, board FROM qt),
cands AS (SELECT learner_id, board, unnest(list_filter(range(0, length(board)),
                                                      lambda i: substr(board, i + 1, 1) = '1')) AS action
          FROM boards),
scored AS (
  SELECT c.learner_id, c.board, c.action, coalesce(q.q, 0.0) AS q,
         max(coalesce(q.q, 0.0)) OVER (PARTITION BY c.learner_id, c.board) AS best
  FROM cands c LEFT JOIN qt q ON q.learner_id = c.learner_id AND q.board = c.board AND q.action = c.action)
SELECT learner_id, board, action::INT AS action, q FROM scored WHERE q >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY learner_id, board ORDER BY scored.action) = 1
