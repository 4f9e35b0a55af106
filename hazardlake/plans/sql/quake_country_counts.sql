-- Published quakes per country of the nearest place (brute force over all places).
with {features},
firsts as (
  select *, row_number() over (partition by id order by fetched_at, poll_id, position) as rn from valid
),
q as (
  select id, latitude, longitude, magnitude from firsts
  where rn = 1 and latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)
),
dist as (
  select q.id, q.magnitude, p.place_id, p.cc,
         asin(sqrt(least(1.0, pow(sin(radians(p.lat - q.latitude) / 2), 2)
           + cos(radians(q.latitude)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - q.longitude) / 2), 2)))) as d
  from q, places p
),
nearest as (
  select *, row_number() over (partition by id order by d, place_id) as r from dist
)
select cc, count(*) as quakes, max(magnitude) filter (where not isnan(magnitude)) as max_magnitude
from nearest where r = 1 group by cc
