-- Rows of the performance CSV files, with the columns found by the names in each file's first line.
WITH lines AS (
  SELECT line_no, file, regexp_replace(line, '\r$', '') AS line FROM series_csv_lines),
split AS (
  SELECT line_no, file, list_transform(regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1),
                                       lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS f
  FROM lines WHERE NOT regexp_full_match(line, '\s*')),
heads AS (
  SELECT file, min(line_no) AS first, arg_min(f, line_no) AS h FROM split GROUP BY file
  HAVING list_sort(arg_min(f, line_no)) = list_sort(['', 'data', '#1 GFlop/s', '#500 GFlop/s', 'Sum GFlop/s'])),
cells AS (
  SELECT line_no, file, f[list_position(h, 'data')] AS data, f[list_position(h, '#1 GFlop/s')] AS a,
         f[list_position(h, '#500 GFlop/s')] AS b, f[list_position(h, 'Sum GFlop/s')] AS c
  FROM split JOIN heads USING (file) WHERE line_no > first AND len(f) = 5)
SELECT line_no AS row_id, regexp_replace(file, '\.csv$', '') AS list_name, nullif(data, '') AS data,
       nullif(a, '')::DOUBLE AS rank1_gflops, nullif(b, '')::DOUBLE AS rank500_gflops, nullif(c, '')::DOUBLE AS sum_gflops
FROM cells
WHERE regexp_full_match(a || ' ' || b || ' ' || c, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)?( ([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)?){2}')
