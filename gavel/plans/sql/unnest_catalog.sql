-- Upcoming catalog rows with their position inside each auction's arrays.
WITH c AS (
SELECT s.lot_number, s.auction_date, s.state, s.lienholder_name, s.borough, s.location_order, s.vin,
       nullif(d.model_year, 'Not Applicable') AS model_year, nullif(d.make, 'Not Applicable') AS make,
       nullif(d.model, 'Not Applicable') AS model, nullif(d.trim, 'Not Applicable') AS trim_level,
       nullif(d.series, 'Not Applicable') AS series, nullif(d.body_class, 'Not Applicable') AS body_class,
       nullif(d.drive_type, 'Not Applicable') AS drive_type,
       nullif(d.engine_number_of_cylinders, 'Not Applicable') AS cylinders,
       nullif(d.displacement_l, 'Not Applicable') AS displacement,
       nullif(d.fuel_type_primary, 'Not Applicable') AS fuel_type,
       nullif(d.engine_configuration, 'Not Applicable') AS engine_configuration,
       nullif(d.base_price, 'Not Applicable') AS base_price,
       nullif(d.transmission_style, 'Not Applicable') AS transmission
FROM auction_list_staging s JOIN auction_list_decoded d ON s.vin = d.vin
WHERE s.auction_date >= DATE '2026-01-01')
SELECT auction_date, borough, location_order,
  CAST(row_number() OVER (PARTITION BY auction_date, borough, location_order
       ORDER BY lot_number NULLS LAST, vin NULLS FIRST, state NULLS FIRST, lienholder_name NULLS FIRST,
                model_year NULLS FIRST, make NULLS FIRST, model NULLS FIRST, trim_level NULLS FIRST,
                series NULLS FIRST, body_class NULLS FIRST, drive_type NULLS FIRST, cylinders NULLS FIRST,
                displacement NULLS FIRST, fuel_type NULLS FIRST, engine_configuration NULLS FIRST,
                base_price NULLS FIRST, transmission NULLS FIRST) - 1 AS INTEGER) AS pos,
  lot_number, state, lienholder_name, vin, model_year, make, model, trim_level, series, body_class, drive_type,
  cylinders, displacement, fuel_type, engine_configuration, base_price, transmission
FROM c
