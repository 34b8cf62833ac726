-- Violations of the stored-table rules, one row per table and check.
SELECT 'auction_list_staging' AS "table", 'vin_null' AS "check", count(*) FILTER (WHERE vin IS NULL) AS violations FROM auction_list_staging
UNION ALL SELECT 'auction_list_staging', 'vin_header', count(*) FILTER (WHERE vin = 'VEHICLE ID') FROM auction_list_staging
UNION ALL SELECT 'auction_list_staging', 'date_null', count(*) FILTER (WHERE auction_date IS NULL) FROM auction_list_staging
UNION ALL SELECT 'auction_list_staging', 'duplicate_rows', (SELECT count(*) FROM auction_list_staging) - (SELECT count(*) FROM (SELECT DISTINCT * FROM auction_list_staging))
UNION ALL SELECT 'url_list', 'url_repeated', count(*) - count(DISTINCT url) FROM url_list
UNION ALL SELECT 'auction_list_decoded', 'vin_repeated', count(*) - count(DISTINCT vin) FROM auction_list_decoded
UNION ALL SELECT 'auction_list_decoded', 'attribute_null', count(*) FILTER (WHERE vin IS NULL OR make IS NULL OR model IS NULL OR model_year IS NULL OR trim IS NULL OR series IS NULL OR body_class IS NULL OR drive_type IS NULL OR engine_number_of_cylinders IS NULL OR displacement_l IS NULL OR fuel_type_primary IS NULL OR engine_configuration IS NULL OR base_price IS NULL OR transmission_style IS NULL OR doors IS NULL OR vehicle_type IS NULL OR error_code IS NULL) FROM auction_list_decoded
UNION ALL SELECT 'car_aggregates', 'key_repeated', (SELECT count(*) FROM car_aggregates) - (SELECT count(*) FROM (SELECT DISTINCT make, model, year FROM car_aggregates))
UNION ALL SELECT 'car_aggregates', 'stat_order', count(*) FILTER (WHERE min_price > median_price OR median_price > max_price OR (min_mileage IS NOT NULL AND median_mileage IS NOT NULL AND max_mileage IS NOT NULL AND (min_mileage > median_mileage OR median_mileage > max_mileage))) FROM car_aggregates
UNION ALL SELECT 'car_prices', 'key_repeated', (SELECT count(*) FROM car_prices) - (SELECT count(*) FROM (SELECT DISTINCT make, model, year, price, mileage FROM car_prices))
UNION ALL SELECT 'car_prices', 'negative_value', count(*) FILTER (WHERE price < 0 OR mileage < 0) FROM car_prices
