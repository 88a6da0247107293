SELECT zip_code, lat AS avg_lat, lng AS avg_lng, city, state FROM zip_places
