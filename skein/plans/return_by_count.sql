-- Mean return of complete hands by the running card count before their first step.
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
  FROM firsts f JOIN shape h USING (episode_id)),
weights AS (
  SELECT step_id, table_id, ts, reshuffled, episode_id, step,
         coalesce(list_sum(list_transform(cards, lambda c: CASE WHEN c IN (1, 10) THEN -1.0 WHEN c IN (2, 7) THEN 0.5
           WHEN c IN (3, 4, 6) THEN 1.0 WHEN c = 5 THEN 1.5 WHEN c = 9 THEN -0.5 ELSE 0.0 END)), 0.0)::DOUBLE AS w
  FROM s),
segments AS (
  SELECT *, sum(reshuffled::INT) OVER (PARTITION BY table_id ORDER BY ts, step_id) AS segment FROM weights),
counts AS (
  SELECT episode_id, step, coalesce(sum(w) OVER (PARTITION BY table_id, segment ORDER BY ts, step_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS count_before
  FROM segments)
SELECT count_before, count(*) AS hands, avg(hand_return) AS mean_return
FROM counts JOIN hands USING (episode_id) WHERE step = 0 AND complete GROUP BY count_before
