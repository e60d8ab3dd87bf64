-- Greedy CTC decoding of each recogniser output on its own.
WITH cls AS (SELECT logit_id, file, det_idx, view,
                    list_transform(logits, lambda s: list_position(s, list_max(s)) - 1) AS c FROM plate_logits)
SELECT logit_id, file, det_idx, view,
       array_to_string(list_transform(list_filter(c, lambda x, i: x <> 0 AND (i = 1 OR x <> c[i - 1])),
                                      lambda x: substr('0123456789ABCEHKMOPTXY', x, 1)), '') AS text
FROM cls
