-- Whether each whole line is lower-case ASCII words separated by single spaces.
SELECT line_id, regexp_full_match(value, '[a-z]+( [a-z]+)*') AS whole FROM text_lines
