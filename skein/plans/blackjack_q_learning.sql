-- Q table after 50 synchronous sweeps (alpha 0.1, gamma 1) over the complete hands' transitions.
-- Synchronous sweeps as a recursive query: each step reads only the previous sweep's table.
WITH RECURSIVE s AS (SELECT DISTINCT * FROM hand_steps),
per_step AS (
  SELECT episode_id, step, count(*) AS c, sum(done::INT) AS dones
  FROM s GROUP BY episode_id, step),
shape AS (
  SELECT episode_id, min(step) AS mn, max(step) AS mx, count(*) AS nd, max(c) AS maxc,
         sum(dones) AS dones, arg_max(dones, step) AS last_dones
  FROM per_step GROUP BY episode_id),
firsts AS (
  SELECT episode_id, arg_min(table_id, (step, step_id)) AS table_id,
         arg_min(policy, (step, step_id)) AS policy, arg_min(ts, (step, step_id)) AS start_ts,
         min(ts) AS first_ts, count(*)::INT AS steps, sum(reward) AS hand_return
  FROM s GROUP BY episode_id),
hands AS (
  SELECT f.*, (h.mn = 0 AND h.mx = h.nd - 1 AND h.maxc = 1 AND h.dones = 1 AND h.last_dones = 1) AS complete
  FROM firsts f JOIN shape h USING (episode_id)),
tr AS (
SELECT step_id, episode_id, policy, ts, player_sum, dealer_card, usable_ace, action, reward, done,
       CASE WHEN NOT done THEN lead(player_sum) OVER w END AS next_sum,
       CASE WHEN NOT done THEN lead(dealer_card) OVER w END AS next_dealer,
       CASE WHEN NOT done THEN lead(usable_ace) OVER w END AS next_ace
FROM s WHERE episode_id IN (SELECT episode_id FROM hands WHERE complete)
WINDOW w AS (PARTITION BY episode_id ORDER BY step)
),
pairs AS (SELECT player_sum, dealer_card, usable_ace, action, count(*) AS n, sum(reward) AS sr FROM tr GROUP BY player_sum, dealer_card, usable_ace, action),
edges AS (SELECT player_sum, dealer_card, usable_ace, action, next_sum, next_dealer, next_ace, count(*) AS c FROM tr WHERE NOT done
          GROUP BY player_sum, dealer_card, usable_ace, action, next_sum, next_dealer, next_ace),
sw(it, player_sum, dealer_card, usable_ace, action, q) AS (
  SELECT 0, player_sum, dealer_card, usable_ace, action, 0.0::DOUBLE FROM pairs
  UNION ALL
  SELECT p.it + 1, p.player_sum, p.dealer_card, p.usable_ace, p.action,
         p.q + 0.1 * ((pr.sr + 1.0 * coalesce(b.sv, 0.0)) / pr.n - p.q)
  FROM sw p JOIN pairs pr ON p.player_sum = pr.player_sum AND p.dealer_card = pr.dealer_card AND p.usable_ace = pr.usable_ace AND p.action = pr.action
  LEFT JOIN (
    SELECT e.player_sum, e.dealer_card, e.usable_ace, e.action, sum(e.c * v.v) AS sv
    FROM edges e JOIN (
      SELECT player_sum, dealer_card, usable_ace,
             CASE WHEN count(*) < 3 THEN greatest(max(q), 0.0) ELSE max(q) END AS v
      FROM sw GROUP BY player_sum, dealer_card, usable_ace) v
      ON e.next_sum = v.player_sum AND e.next_dealer = v.dealer_card AND e.next_ace = v.usable_ace
    GROUP BY e.player_sum, e.dealer_card, e.usable_ace, e.action) b ON p.player_sum = b.player_sum AND p.dealer_card = b.dealer_card AND p.usable_ace = b.usable_ace AND p.action = b.action
  WHERE p.it < 50),
qt AS (SELECT s.player_sum, s.dealer_card, s.usable_ace, s.action, pr.n, s.q FROM sw s JOIN pairs pr ON s.player_sum = pr.player_sum AND s.dealer_card = pr.dealer_card AND s.usable_ace = pr.usable_ace AND s.action = pr.action
       WHERE s.it = 50)
SELECT player_sum, dealer_card, usable_ace, action, n::BIGINT AS n, q FROM qt
