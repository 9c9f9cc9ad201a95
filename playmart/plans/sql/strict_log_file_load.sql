WITH {{parsed_lines}}
SELECT file_path, if(count(reason) > 0, 'refused', 'loaded') AS status, count(*) AS n_lines,
    count(reason) AS n_rejected, min(line_no) FILTER (reason IS NOT NULL) AS first_rejected_line,
    if(count(reason) > 0, 0, count(*) FILTER (page = 'NextSong')) AS n_staged
FROM log_lines LEFT JOIN parsed_lines USING (file_path, line_no)
GROUP BY file_path
