-- Held-out mean absolute TD error of every (gamma, alpha) fit; best alpha within each gamma.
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
tr_all AS (
SELECT step_id, episode_id, policy, ts, player_sum, dealer_card, usable_ace, action, reward, done,
       CASE WHEN NOT done THEN lead(player_sum) OVER w END AS next_sum,
       CASE WHEN NOT done THEN lead(dealer_card) OVER w END AS next_dealer,
       CASE WHEN NOT done THEN lead(usable_ace) OVER w END AS next_ace
FROM s WHERE episode_id IN (SELECT episode_id FROM hands WHERE complete)
WINDOW w AS (PARTITION BY episode_id ORDER BY step)
),
grid(gamma, alpha) AS (VALUES (0.1::DOUBLE, 1e-06::DOUBLE), (0.1::DOUBLE, 1e-05::DOUBLE), (0.1::DOUBLE, 0.0001::DOUBLE), (0.1::DOUBLE, 0.001::DOUBLE), (0.1::DOUBLE, 0.01::DOUBLE), (0.1::DOUBLE, 0.1::DOUBLE), (0.1::DOUBLE, 1.0::DOUBLE), (0.3::DOUBLE, 1e-06::DOUBLE), (0.3::DOUBLE, 1e-05::DOUBLE), (0.3::DOUBLE, 0.0001::DOUBLE), (0.3::DOUBLE, 0.001::DOUBLE), (0.3::DOUBLE, 0.01::DOUBLE), (0.3::DOUBLE, 0.1::DOUBLE), (0.3::DOUBLE, 1.0::DOUBLE), (0.5::DOUBLE, 1e-06::DOUBLE), (0.5::DOUBLE, 1e-05::DOUBLE), (0.5::DOUBLE, 0.0001::DOUBLE), (0.5::DOUBLE, 0.001::DOUBLE), (0.5::DOUBLE, 0.01::DOUBLE), (0.5::DOUBLE, 0.1::DOUBLE), (0.5::DOUBLE, 1.0::DOUBLE), (0.7::DOUBLE, 1e-06::DOUBLE), (0.7::DOUBLE, 1e-05::DOUBLE), (0.7::DOUBLE, 0.0001::DOUBLE), (0.7::DOUBLE, 0.001::DOUBLE), (0.7::DOUBLE, 0.01::DOUBLE), (0.7::DOUBLE, 0.1::DOUBLE), (0.7::DOUBLE, 1.0::DOUBLE), (0.9::DOUBLE, 1e-06::DOUBLE), (0.9::DOUBLE, 1e-05::DOUBLE), (0.9::DOUBLE, 0.0001::DOUBLE), (0.9::DOUBLE, 0.001::DOUBLE), (0.9::DOUBLE, 0.01::DOUBLE), (0.9::DOUBLE, 0.1::DOUBLE), (0.9::DOUBLE, 1.0::DOUBLE), (1.0::DOUBLE, 1e-06::DOUBLE), (1.0::DOUBLE, 1e-05::DOUBLE), (1.0::DOUBLE, 0.0001::DOUBLE), (1.0::DOUBLE, 0.001::DOUBLE), (1.0::DOUBLE, 0.01::DOUBLE), (1.0::DOUBLE, 0.1::DOUBLE), (1.0::DOUBLE, 1.0::DOUBLE)),
starts AS (SELECT episode_id, start_ts FROM hands WHERE complete),
tr AS (SELECT t.*, g.gamma, g.alpha FROM tr_all t JOIN starts USING (episode_id), grid g
       WHERE starts.start_ts < TIMESTAMPTZ '2026-06-01 00:00:00+00'),
held AS (SELECT t.*, g.gamma, g.alpha FROM tr_all t JOIN starts USING (episode_id), grid g
         WHERE starts.start_ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
pairs AS (SELECT gamma, alpha, player_sum, dealer_card, usable_ace, action, count(*) AS n, sum(reward) AS sr FROM tr GROUP BY gamma, alpha, player_sum, dealer_card, usable_ace, action),
edges AS (SELECT gamma, alpha, player_sum, dealer_card, usable_ace, action, next_sum, next_dealer, next_ace, count(*) AS c FROM tr WHERE NOT done
          GROUP BY gamma, alpha, player_sum, dealer_card, usable_ace, action, next_sum, next_dealer, next_ace),
sw(it, gamma, alpha, player_sum, dealer_card, usable_ace, action, q) AS (
  SELECT 0, gamma, alpha, player_sum, dealer_card, usable_ace, action, 0.0::DOUBLE FROM pairs
  UNION ALL
  SELECT p.it + 1, p.gamma, p.alpha, p.player_sum, p.dealer_card, p.usable_ace, p.action,
         p.q + p.alpha * ((pr.sr + p.gamma * coalesce(b.sv, 0.0)) / pr.n - p.q)
  FROM sw p JOIN pairs pr ON p.gamma = pr.gamma AND p.alpha = pr.alpha AND p.player_sum = pr.player_sum AND p.dealer_card = pr.dealer_card AND p.usable_ace = pr.usable_ace AND p.action = pr.action
  LEFT JOIN (
    SELECT e.gamma, e.alpha, e.player_sum, e.dealer_card, e.usable_ace, e.action, sum(e.c * v.v) AS sv
    FROM edges e JOIN (
      SELECT gamma, alpha, player_sum, dealer_card, usable_ace,
             CASE WHEN count(*) < 3 THEN greatest(max(q), 0.0) ELSE max(q) END AS v
      FROM sw GROUP BY gamma, alpha, player_sum, dealer_card, usable_ace) v
      ON e.gamma = v.gamma AND e.alpha = v.alpha AND e.next_sum = v.player_sum AND e.next_dealer = v.dealer_card AND e.next_ace = v.usable_ace
    GROUP BY e.gamma, e.alpha, e.player_sum, e.dealer_card, e.usable_ace, e.action) b ON p.gamma = b.gamma AND p.alpha = b.alpha AND p.player_sum = b.player_sum AND p.dealer_card = b.dealer_card AND p.usable_ace = b.usable_ace AND p.action = b.action
  WHERE p.it < 50),
qt AS (SELECT s.gamma, s.alpha, s.player_sum, s.dealer_card, s.usable_ace, s.action, pr.n, s.q FROM sw s JOIN pairs pr ON s.gamma = pr.gamma AND s.alpha = pr.alpha AND s.player_sum = pr.player_sum AND s.dealer_card = pr.dealer_card AND s.usable_ace = pr.usable_ace AND s.action = pr.action
       WHERE s.it = 50),
vals AS (SELECT gamma, alpha, player_sum, dealer_card, usable_ace,
                CASE WHEN count(*) < 3 THEN greatest(max(q), 0.0) ELSE max(q) END AS v
         FROM qt GROUP BY gamma, alpha, player_sum, dealer_card, usable_ace),
scores AS (
  SELECT h.gamma, h.alpha,
         avg(abs(h.reward + h.gamma * CASE WHEN h.done THEN 0.0 ELSE coalesce(v.v, 0.0) END - coalesce(q.q, 0.0))) AS score
  FROM held h
  LEFT JOIN vals v ON v.gamma = h.gamma AND v.alpha = h.alpha AND v.player_sum = h.next_sum
                  AND v.dealer_card = h.next_dealer AND v.usable_ace = h.next_ace
  LEFT JOIN qt q ON q.gamma = h.gamma AND q.alpha = h.alpha AND q.player_sum = h.player_sum
                AND q.dealer_card = h.dealer_card AND q.usable_ace = h.usable_ace AND q.action = h.action
  GROUP BY h.gamma, h.alpha),
all_points AS (SELECT g.gamma, g.alpha, s.score FROM grid g LEFT JOIN scores s USING (gamma, alpha))
SELECT gamma, alpha, score,
       row_number() OVER (PARTITION BY gamma ORDER BY score ASC NULLS LAST, alpha) = 1 AS best
FROM all_points
