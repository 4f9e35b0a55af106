-- Nearest place of every detection by comparing it with every place.
with d as (
  select fetch_id, row_no, latitude, longitude from fire_detections
  where latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)
),
dist as (
  select d.fetch_id, d.row_no, p.place_id, p.cc,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(p.lat - d.latitude) / 2), 2)
           + cos(radians(d.latitude)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - d.longitude) / 2), 2))))
           as distance_km
  from d, places p
),
ranked as (
  select *, row_number() over (partition by fetch_id, row_no order by distance_km, place_id) as rn from dist
)
select fetch_id, row_no, place_id, cc, distance_km from ranked where rn = 1
