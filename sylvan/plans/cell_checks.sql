-- Per cell: parts, rings and points as stored, open rings, clockwise rings
-- (negative shoelace area, rings closed implicitly) and the measured area
-- in km2 (each part's shell minus its holes, WGS 84 factor at the latitude
-- of the part's first point).
WITH r AS (
  SELECT sa1_main16, areasqkm16, len(geometry.coordinates) AS n_parts,
         generate_subscripts(geometry.coordinates, 1) AS part_idx,
         unnest(geometry.coordinates) AS part
  FROM area_cells
), g AS (
  SELECT sa1_main16, areasqkm16, n_parts, part_idx, part[1][1][2] AS lat,
         generate_subscripts(part, 1) AS ring_idx, unnest(part) AS ring
  FROM r
), a AS (
  SELECT *, len(ring) AS n,
         list_sum(list_transform(range(1, len(ring) + 1), lambda i:
             (ring[i][1] - ring[1][1]) * (ring[i % len(ring) + 1][2] - ring[1][2])
           - (ring[i % len(ring) + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2]))) / 2 AS signed
  FROM g
), parts AS (
  SELECT sa1_main16, part_idx, any_value(lat) AS lat,
         sum(CASE WHEN ring_idx = 1 THEN abs(signed) ELSE -abs(signed) END) AS area_deg2
  FROM a GROUP BY sa1_main16, part_idx
), areas AS (
  SELECT sa1_main16,
         sum(area_deg2 * pow(6378137.0 * pi() / 180.0, 2) * (1 - 0.00669437999014) * cos(radians(lat))
             / pow(1 - 0.00669437999014 * pow(sin(radians(lat)), 2), 2)) / 1e6 AS measured_km2
  FROM parts GROUP BY sa1_main16
), counts AS (
  SELECT sa1_main16, any_value(areasqkm16) AS areasqkm16, any_value(n_parts) AS n_parts,
         count(*) AS n_rings, sum(n) AS n_points,
         count_if(ring[1] != ring[len(ring)]) AS n_open, count_if(signed < 0) AS n_clockwise
  FROM a GROUP BY sa1_main16
)
SELECT c.sa1_main16, c.n_parts::INTEGER AS n_parts, c.n_rings::INTEGER AS n_rings,
       c.n_points::INTEGER AS n_points, c.n_open::INTEGER AS n_open, c.n_clockwise::INTEGER AS n_clockwise,
       a.measured_km2, c.areasqkm16 = 0 AS zero_declared
FROM counts c JOIN areas a USING (sa1_main16)
