-- Running card count per shoe, restarting before the first card of a reshuffled step.
WITH s AS (SELECT DISTINCT step_id, table_id, ts, reshuffled, cards FROM hand_steps),
cards AS (
  SELECT table_id, step_id, ts, reshuffled, unnest(cards) AS card,
         generate_subscripts(cards, 1) - 1 AS pos
  FROM s),
seg AS (
  SELECT *, sum(CASE WHEN pos = 0 AND reshuffled THEN 1 ELSE 0 END)
              OVER (PARTITION BY table_id ORDER BY ts, step_id, pos
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM cards)
SELECT table_id, step_id, pos::INT AS pos, card::INT AS card,
       sum(CASE card WHEN 1 THEN -1.0 WHEN 2 THEN 0.5 WHEN 3 THEN 1.0 WHEN 4 THEN 1.0 WHEN 5 THEN 1.5
                     WHEN 6 THEN 1.0 WHEN 7 THEN 0.5 WHEN 8 THEN 0.0 WHEN 9 THEN -0.5 WHEN 10 THEN -1.0 END)
         OVER (PARTITION BY table_id, segment ORDER BY ts, step_id, pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM seg
