(SELECT file_id, line_no - 1 AS row_no,
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
 FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
       FROM (SELECT file_id,
                    [line FOR line IN string_split_regex(
                         regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS lines
             FROM export_files)))
