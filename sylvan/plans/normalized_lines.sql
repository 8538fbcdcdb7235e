-- Lines without white space between a word character and '.' or ',', and
-- with every other white-space run turned into one tab.
SELECT line_id,
       regexp_replace(
         regexp_replace(value, '([A-Za-z0-9_])[ \t\n\v\f\r]+([.,])', '\1\2', 'g'),
         '[ \t\n\v\f\r]+', chr(9), 'g') AS text
FROM text_lines
