-- The cell records as stored.
SELECT * FROM area_cells
