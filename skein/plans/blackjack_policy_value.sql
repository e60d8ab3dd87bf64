-- Mean return of the complete hands of each policy.
WITH s AS (SELECT DISTINCT * FROM hand_steps),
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
  FROM firsts f JOIN shape h USING (episode_id))
SELECT policy, count(*)::BIGINT AS hands, avg(hand_return) AS mean_return
FROM hands WHERE complete GROUP BY policy
