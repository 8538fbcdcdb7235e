-- Distinct geometry types of the cell records with their counts.
SELECT geometry.type AS geometry_type, count(*)::BIGINT AS n FROM area_cells GROUP BY 1
