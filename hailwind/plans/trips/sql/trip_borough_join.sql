-- Every trip with its pickup zone and borough.
SELECT trips.*, location_id, borough
FROM {{trips_without_nan}} AS trips LEFT JOIN taxi_zones ON pu_location_id = location_id
