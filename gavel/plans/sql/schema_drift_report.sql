-- Every pending VIN's value of every decoder variable without a column.
WITH p AS (SELECT DISTINCT vin FROM auction_list_staging s
           WHERE NOT EXISTS (SELECT 1 FROM auction_list_decoded d WHERE d.vin = s.vin)),
names AS (SELECT DISTINCT variable FROM vin_attributes WHERE vin IN (SELECT vin FROM p)
          AND variable NOT IN ('Make', 'Model', 'Model Year', 'Trim', 'Series', 'Body Class', 'Drive Type',
            'Engine Number of Cylinders', 'Displacement (L)', 'Fuel Type - Primary', 'Engine Configuration',
            'Base Price ($)', 'Transmission Style', 'Doors', 'Vehicle Type', 'Error Code')),
a AS (SELECT vin, variable, first(value ORDER BY ordinal) AS value FROM vin_attributes
      WHERE vin IN (SELECT vin FROM p) GROUP BY vin, variable)
SELECT p.vin, n.variable AS "column", coalesce(a.value, 'Not Applicable') AS value
FROM p CROSS JOIN names n LEFT JOIN a ON a.vin = p.vin AND a.variable = n.variable
