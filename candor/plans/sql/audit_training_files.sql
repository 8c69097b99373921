WITH checked AS (
    SELECT
        file_name, line_no,
        if(verdict = 'good' AND line_id > min(line_id) OVER (PARTITION BY verdict, id), 'repeated_id', verdict)
            AS verdict
    FROM parsed_training_lines
)
SELECT file_name, verdict, count(*) AS line_count, min(line_no) AS first_line_no FROM checked GROUP BY ALL
